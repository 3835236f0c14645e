"""Why two addresses are in one cluster: the shortest chain of payments that links them.

A payment links all addresses that it spends from.  The search goes through
all pairs at once, one payment further in each round, and remembers how each
address was reached.  Stepping from an address to its payments and from a
payment to its addresses visits each input a fixed number of times, where
stepping between linked addresses would meet every pair of them.

Pairs often share an address, such as the one that names a cluster.  One
search from the shared address then serves all its pairs.  A pair that shares
neither of its addresses is searched from both ends, which meet half-way and
so visit far fewer addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgergraph.operators.joins import broadcast_if_small
from ledgergraph.session import new_work_dir

STEPS = "address_a string, address_b string, step bigint, txid string, from_address string, to_address string"


def payment_addresses(resolved_inputs: DataFrame) -> DataFrame:
    """The addresses (``txid``, ``address``) of every payment that links any."""
    spent = resolved_inputs.where((F.col("status") == "resolved") & F.col("address").isNotNull())
    several = spent.groupBy("txid").agg(F.min("address").alias("a"), F.max("address").alias("b")).where("a < b")
    return spent.select("txid", "address").join(several.select("txid"), "txid", "left_semi").distinct()


def planned_searches(pairs: DataFrame) -> DataFrame:
    """Each pair of different addresses once, with the end ``root`` that its search
    starts from, the ``other`` end, and whether it starts ``both`` ways."""
    pairs = pairs.select("address_a", "address_b").where("address_a <> address_b").distinct()
    ends = pairs.select(F.explode(F.array("address_a", "address_b")).alias("end"))
    often = ends.groupBy("end").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(often.toDF(f"address_{side}", f"n_{side}"), f"address_{side}")
    a_first = (F.col("n_a") > F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("address_a") < F.col("address_b")))
    return pairs.select(
        "address_a", "address_b",
        F.when(a_first, F.col("address_a")).otherwise(F.col("address_b")).alias("root"),
        F.when(a_first, F.col("address_b")).otherwise(F.col("address_a")).alias("other"),
        (F.greatest("n_a", "n_b") == 1).alias("both"),
    )


def _next_layer(frontier: DataFrame, payments: DataFrame, reached: DataFrame) -> DataFrame:
    """Addresses one payment away from the ``frontier`` that no round before reached."""
    frontier = broadcast_if_small(frontier.select("root", "address"))
    through = payments.join(frontier, "address").groupBy("root", "txid").agg(F.min("address").alias("via"))
    found = (
        payments.join(broadcast_if_small(through), "txid")
        .groupBy("root", "address")
        .agg(F.min(F.struct("txid", "via")).alias("by"))
    )
    return found.join(reached.select("root", "address"), ["root", "address"], "left_anti").select(
        "root", "address", "by.txid", "by.via"
    )


def _meetings(searches: DataFrame, new: DataFrame, reached: DataFrame) -> DataFrame:
    """Where the searches of a pair meet: ``at``, with its distance from either end."""
    pair = ["address_a", "address_b", "root", "other"]
    arrived = searches.where("NOT both").join(new, (new["root"] == searches["root"]) & (new["address"] == searches["other"]))
    met = [arrived.select(*[searches[c] for c in pair], F.col("address").alias("at"), "distance", F.lit(0).alias("rest"))]
    two = searches.where("both")
    for ours, theirs in ((new, reached), (reached, new)):
        ours = ours.select(F.col("root"), F.col("address").alias("at"), "distance")
        theirs = theirs.select(F.col("root").alias("other"), F.col("address").alias("at"), F.col("distance").alias("rest"))
        met.append(two.select(*pair).join(ours, "root").join(theirs, ["other", "at"]).select(*pair, "at", "distance", "rest"))
    best = F.min(F.struct((F.col("distance") + F.col("rest")).alias("length"), "at", "distance", "rest"))
    return reduce(DataFrame.unionByName, met).groupBy(*pair).agg(best.alias("m")).select(*pair, "m.*")


def shortest_links(payments: DataFrame, pairs: DataFrame, work_dir: str | None = None) -> DataFrame:
    """One shortest chain of payments for each of ``pairs`` (``address_a``,
    ``address_b``), one row per step.

    ``payments`` lists the addresses of each payment (``txid``, ``address``).
    Pairs of equal or null addresses, and pairs that nothing links, give no
    rows; repeated pairs count once."""
    spark = payments.sparkSession
    work_dir = work_dir or new_work_dir(spark, "explanations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    payments = stored(payments, "payments")
    searches = open_ = stored(planned_searches(pairs), "searches")
    ends = searches.select(F.col("root").alias("end")).unionByName(searches.where("both").select(F.col("other").alias("end")))
    start = ends.distinct().select(
        F.col("end").alias("root"), F.col("end").alias("address"),
        F.lit(None).cast("string").alias("txid"), F.lit(None).cast("string").alias("via"),
    )
    layers, found = [stored(start, "layer-0")], []
    while not open_.isEmpty():
        n = len(layers)
        reached = reduce(DataFrame.unionByName, [l.withColumn("distance", F.lit(i)) for i, l in enumerate(layers)])
        active = open_.select("root").unionByName(open_.where("both").select(F.col("other").alias("root"))).distinct()
        layers.append(stored(_next_layer(layers[-1].join(active, "root", "left_semi"), payments, reached), f"layer-{n}"))
        new = layers[-1].withColumn("distance", F.lit(n))
        found.append(stored(_meetings(open_, new, reached.unionByName(new)), f"met-{n}"))
        # A search that reaches nothing new has seen its whole cluster.
        alive = layers[-1].select("root").distinct()
        open_ = open_.join(alive, "root", "left_semi").join(found[-1], ["address_a", "address_b"], "left_anti")
        open_ = stored(open_, f"open-{n}")
    return _chains(found, layers, stored) if found else spark.createDataFrame([], STEPS)


def _chains(found: list[DataFrame], layers: list[DataFrame], stored) -> DataFrame:
    """Walks back from where the searches met to both ends, the farthest first."""
    met = reduce(DataFrame.unionByName, found)
    pair = ["address_a", "address_b", "length"]
    walks = met.select(*pair, "root", F.col("at").alias("address"), "distance").unionByName(
        met.select(*pair, F.col("other").alias("root"), F.col("at").alias("address"), F.col("rest").alias("distance"))
    )
    walks = stored(walks.where("distance > 0"), "walks")
    steps, walking = [], None
    for n in range(len(layers) - 1, 0, -1):
        here = walks.where(F.col("distance") == n).drop("distance")
        here = here if walking is None else here.unionByName(walking)
        taken = stored(layers[n].join(broadcast_if_small(here), ["root", "address"]), f"steps-{n}")
        steps.append(taken.withColumn("distance", F.lit(n)))
        walking = taken.select(*pair, "root", F.col("via").alias("address"))
    from_a = F.col("root") == F.col("address_a")
    return reduce(DataFrame.unionByName, steps).select(
        "address_a", "address_b",
        F.when(from_a, F.col("distance")).otherwise(F.col("length") - F.col("distance") + 1).cast("bigint").alias("step"),
        "txid",
        F.when(from_a, F.col("via")).otherwise(F.col("address")).alias("from_address"),
        F.when(from_a, F.col("address")).otherwise(F.col("via")).alias("to_address"),
    )
