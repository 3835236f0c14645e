"""What single transactions do to clusters: which ones joined them, and which hold them together.

Both questions compare each transaction with many others.  To know what a
transaction joined, all earlier ones must be in effect; to know what falls
apart without it, all others.  Clustering anew for each is out of the
question, so the transactions are halved again and again.  One half sees the
other half's links as already in effect: linked addresses become one address
with the sum of their sizes, and what remains is a smaller problem of the same
kind.  Each halving is one run of connected components over all groups
together, and the number of halvings is logarithmic.

Groups of at most ``MOST_LINKS`` links are then settled by a task each, with
plain union-find.  No cluster, however large, has to fit into a task.  Clusters
that do are independent of all others and are settled without any halving.

Addresses and events are numbered once.  All steps go by these numbers, which
take up a small part of the room of the texts, in shuffles and in tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgergraph.operators.graph import star_forest
from ledgergraph.operators.joins import MAX_HOT_KEYS, MIN_HOT_ROWS, attach_per_key, broadcast_if_small, split_hot_join
from ledgergraph.session import new_work_dir

#: Links settled by one task; those of one height always stay together.
MOST_LINKS = 500_000

MERGES = "number bigint, n_merged bigint, second_size bigint, n_addresses bigint"
PARTS = "number bigint, n_parts bigint, largest_part bigint, second_part bigint, n_addresses bigint"


class Forest:
    """Union-find over addresses 0, 1, ... with sizes.  Joins can be taken back, newest first."""

    def __init__(self, sizes: list[int]):
        self.parent = list(range(len(sizes)))
        self.size = sizes
        self.joined: list[int] = []

    def root(self, address: int) -> int:
        while (up := self.parent[address]) != address:
            address = up
        return address

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.root(a), self.root(b)), key=self.size.__getitem__)
        if a != b:
            self.parent[a] = b
            self.size[b] += self.size[a]
            self.joined.append(a)

    def take_back(self, n_joined: int) -> None:
        while len(self.joined) > n_joined:
            a = self.joined.pop()
            self.size[self.parent[a]] -= self.size[a]
            self.parent[a] = a


class Events:
    """The events of one task in chain order, and all their addresses, still apart."""

    def __init__(self, links: pd.DataFrame):
        links = links.sort_values("number")
        ends = np.concatenate([links["src"], links["dst"]])
        _, first, places = np.unique(ends, return_index=True, return_inverse=True)
        self.forest = Forest(np.concatenate([links["src_size"], links["dst_size"]])[first].tolist())
        self.src, self.dst = places[: len(links)].tolist(), places[len(links) :].tolist()
        numbers, starts = np.unique(links["number"], return_index=True)
        self.numbers, self.starts = numbers.tolist(), [*starts.tolist(), len(links)]

    def join(self, start: int, stop: int) -> None:
        """Bring the events from ``start`` to ``stop`` into effect."""
        for i in range(self.starts[start], self.starts[stop]):
            self.forest.join(self.src[i], self.dst[i])

    def sizes(self, event: int) -> list[int]:
        """Sizes of the clusters that an event touches, largest first."""
        own = slice(self.starts[event], self.starts[event + 1])
        roots = {self.forest.root(a) for ends in (self.src[own], self.dst[own]) for a in ends}
        return sorted((self.forest.size[r] for r in roots), reverse=True)


def _rows(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def _merges(links: pd.DataFrame) -> pd.DataFrame:
    events, rows = Events(links), []
    for k, number in enumerate(events.numbers):
        sizes = events.sizes(k)
        if len(sizes) > 1:
            rows.append((number, len(sizes), sizes[1], sum(sizes)))
        events.join(k, k + 1)
    return _rows(rows, MERGES)


def _parts(links: pd.DataFrame) -> pd.DataFrame:
    events = Events(links)
    rows, waiting = [], [(0, len(events.numbers), 0, (0, 0))]
    while waiting:
        # All events but those from start to stop are in effect once ``apply`` is.
        start, stop, n_joined, apply = waiting.pop()
        events.forest.take_back(n_joined)
        events.join(*apply)
        if stop - start > 1:
            middle, now = (start + stop) // 2, len(events.forest.joined)
            waiting += [(start, middle, now, (middle, stop)), (middle, stop, now, (start, middle))]
        elif stop > start:
            sizes = events.sizes(start)
            if len(sizes) > 1:
                rows.append((events.numbers[start], len(sizes), sizes[0], sizes[1], sum(sizes)))
    return _rows(rows, PARTS)


def _with_others_in_effect(links: DataFrame, bit: int, both_ways: bool, span: int, stored: Callable) -> DataFrame:
    """``links`` once each group's sibling is in effect; unless ``both_ways``, only the
    earlier sibling is.  Links within one cluster are gone then.  Addresses are
    numbered below ``span``, so that a group and an address make one number."""
    group = F.shiftright("leaf", bit).cast("bigint")
    later = group % 2 == 1

    def of_group(group: Column, address: str) -> Column:
        return group * F.lit(span) + F.col(address)

    acting = links if both_ways else links.where(~later)
    sibling = group.bitwiseXOR(F.lit(1).cast("bigint"))
    acting = stored(acting.select(
        of_group(sibling, "src").alias("src"), "src_size", of_group(sibling, "dst").alias("dst"), "dst_size"
    ))
    ends = acting.select(F.col("src").alias("id"), F.col("src_size").alias("size")).unionByName(
        acting.select(F.col("dst").alias("id"), F.col("dst_size").alias("size"))
    ).distinct()
    members = ends.join(star_forest(acting).hint("merge"), F.col("id") == F.col("u"), "left").select(
        "id", F.coalesce("v", "id").alias("component"), "size"
    )
    members = stored(members)
    totals = members.groupBy(F.col("component").alias("of")).agg(F.sum("size").alias("total"))
    label = (F.col("component") % F.lit(span)).alias("label")
    labels = stored(attach_per_key(members, "component", totals, "of").select("id", label, "total"))
    seen = links if both_ways else links.where(later)
    for side in ("src", "dst"):
        seen = stored(attach_per_key(seen.withColumn("key", of_group(group, side)), "key", labels, "id").withColumns({
            side: F.coalesce("label", side), f"{side}_size": F.coalesce("total", f"{side}_size"),
        }).drop("key", "label", "total"))
    seen = seen.where("src <> dst")
    return seen if both_ways else seen.unionByName(links.where(~later))


def _numbered(events: DataFrame, stored: Callable) -> tuple[DataFrame, int]:
    """The links of ``events`` with a number instead of each address, and the end of these numbers."""
    links = events.select("number", "at", F.explode("links").alias("link")).select("number", "at", "link.*")
    names = stored(links.select(F.explode(F.array("src", "dst")).alias("name")).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_ends")
    ).withColumn("row", F.monotonically_increasing_id()))
    # Spark numbers the rows of each partition from a far higher start; dealt in turn they stay small.
    part, row = F.shiftright("row", 33), F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    n_parts, n_rows = (int(n or 0) + 1 for n in names.agg(F.max(part), F.max(row)).first())
    n_links = links.count()
    hot = max(MIN_HOT_ROWS, math.ceil(2 * n_links / MAX_HOT_KEYS))
    one = F.lit(1).cast("bigint")
    for side in ("src", "dst"):
        number = names.select("name", "n_ends", (row * n_parts + part).alias("address"))
        links = split_hot_join(links, side, number, "name", "n_ends", hot if n_links > hot else None)
        links = links.withColumn(side, F.col("address")).withColumn(f"{side}_size", one).drop("address")
    return stored(links), n_parts * n_rows


def _settled(links: DataFrame, settle: Callable, schema: str, both_ways: bool, most: int, work_dir: str | None) -> DataFrame:
    spark = links.sparkSession
    work_dir = work_dir or new_work_dir(spark, "merging")
    tables = iter(range(1 << 30))

    def stored(df: DataFrame) -> DataFrame:
        path = f"{work_dir}/table-{next(tables)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    events = links.where("src <> dst").groupBy("event", "at", "position").agg(
        F.collect_list(F.struct("src", "dst")).alias("links")
    )
    # Sorted first, events are numbered in chain order.
    events = stored(events.orderBy("at", "position", "event").withColumn("number", F.monotonically_increasing_id()))
    numbered, span = _numbered(events, stored)
    found = _grouped(numbered, both_ways, most, span, stored).groupBy("leaf").applyInPandas(settle, schema)
    told = events.select("number", "event", "at", "position", F.col("links")[0]["src"].alias("address"))
    return told.join(found.hint("merge"), "number").drop("number")


def _grouped(links: DataFrame, both_ways: bool, most: int, span: int, stored: Callable) -> DataFrame:
    """``links`` in groups (``leaf``) that a task each can settle."""
    if links.count() <= most:
        return links.withColumn("leaf", F.lit(0))
    large, small = _by_size(links, most, stored)
    # One row per height is few enough for one task to number the groups.
    before = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    per_height = large.groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    leaves = stored(per_height.select(
        F.col("at").alias("height"), F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / most).alias("leaf")
    ))
    large = stored(large.join(broadcast_if_small(leaves), F.col("at") == F.col("height")).drop("height"))
    for bit in reversed(range(int(leaves.agg(F.max("leaf")).first()[0] or 0).bit_length())):
        large = stored(_with_others_in_effect(large, bit, both_ways, span, stored))
    return large.unionByName(small)


def _by_size(links: DataFrame, most: int, stored: Callable) -> tuple[DataFrame, DataFrame]:
    """The links of clusters too large for one task, and those of all others with
    the group (``leaf``, below 0) that settles them along with other clusters."""
    forest = stored(star_forest(links.select("src", "dst")).select("u", "v"))
    # A cluster's smallest address has no link of its own in the forest.
    of = stored(attach_per_key(links, "src", forest, "u").withColumn("cluster", F.coalesce("v", "src")).drop("v"))
    sizes = of.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    # Few clusters can be that large: at most one for every half of a task's links.
    large = F.broadcast(stored(sizes.where(F.col("n") > most // 2).select("cluster")))
    small = of.join(large, "cluster", "left_anti")
    n_groups = 2 * of.count() // most + 1
    group = -1 - F.pmod(F.xxhash64("cluster"), F.lit(n_groups))
    return of.join(large, "cluster", "left_semi").drop("cluster"), small.withColumn("leaf", group).drop("cluster")


def merges(links: DataFrame, most: int = MOST_LINKS, work_dir: str | None = None) -> DataFrame:
    """Every event that joined clusters until then apart, single addresses included.

    ``links`` (``event``, ``at``, ``position``, ``src``, ``dst``) count in order of
    ``at``, ``position`` and ``event``; those of one event hang together.  Returns
    how many clusters were joined, the size of the second largest, the size
    of the whole, and an ``address`` in it."""
    return _settled(links, _merges, MERGES, False, most, work_dir)


def fragile_events(links: DataFrame, most: int = MOST_LINKS, work_dir: str | None = None) -> DataFrame:
    """Every event without whose links its cluster falls into several parts, with
    their number, the sizes of the largest two and of the whole, and an
    ``address`` in it.  ``links`` are those of :func:`merges`."""
    return _settled(links, _parts, PARTS, True, most, work_dir)
