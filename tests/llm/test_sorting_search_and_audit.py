"""Exact copies, ranked search and the filter report, against SQL and brute force."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import pytest

from ledgergraph.llm import audit, copies, search
from tests.conftest import data_dir
from tests.llm.corpus import DOCS, documents, prose

JOBS = {
    "copies": (copies.document_copies, copies.DOCUMENT_COPIES_SQL),
    "search": (search.benchmark_search, search.BENCHMARK_SEARCH_SQL),
    "audit": (audit.filter_interactions, audit.FILTER_INTERACTIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, name):
    job, sql = JOBS[name]
    con, folder = duckdb.connect(), data_dir("sf0.01")
    for t in ("documents", "benchmark", "labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.sql(sql)
    got = job(spark, folder)
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect())) == sorted(expected.fetchall())


def odd_documents(spark):
    """Copies that differ in white space, a repeated row, null and repeated ids, a long text."""
    rng = random.Random(3)
    rows = [(i, rng.choice(["a  b", "a\tb", "a b", " a b", "", None, "A b", "a b"]), "en", "web", 0) for i in range(400)]
    rows += [(7, "a b", "en", "web", 0)] * 2 + [(None, "a b", "en", None, 0), (None, "alone", "en", "", 0)]
    rows += [(1000 + i, prose(1, 30_000), "en", "web", 0) for i in range(3)]
    return spark.createDataFrame(rows, DOCS).repartition(5), rows


@pytest.mark.parametrize("tasks", ["2", "40"])
def test_copies_over_many_tasks(spark, tasks):
    docs, rows = odd_documents(spark)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter(
        (doc_id, min((i for i in ids if i is not None), default=None), len(ids)) for ids in groups.values() for doc_id in ids
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        got = copies.exact_copies(docs.withColumn("kept", docs.source)).collect()
        left = copies.without_copies(docs.withColumn("doc", docs.source))
        assert left.columns == [*docs.columns, "doc"]
        left = left.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == expected
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)
    assert sorted(map(repr, (r["doc_id"] for r in left))) == sorted(map(repr, (r["doc_id"] for r in kept)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([(1, "ab cd")], "item_id bigint, text string")
    assert copies.exact_copies(none).collect() == copies.without_copies(none).collect() == []
    assert audit.filter_report(none, labels).collect() == []
    assert search.search_items(none, items).collect() == []
    assert search.search_items(documents(spark, {1: "ab"}), items.limit(0)).collect() == []


def plain_search(texts: list, query: str, k: int) -> list:
    """(score, id) of the k best documents, scored one by one."""
    words = [Counter(search.words_of(t or "")) for _, t in texts]
    n_docs, all_words = sum(1 for w in words if w), sum(sum(w.values()) for w in words)
    scores = []
    for (doc_id, _), held in zip(texts, words):
        n, score = sum(held.values()), 0
        for term in set(search.words_of(query)) & set(held):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in w for w in words) + 1)))
            length = 100 - 90 + (90 * n * n_docs) // all_words
            score += weight * ((1_000_000_000 * held[term]) // (1000 * held[term] + 8 * length))
        if score:
            scores.append((-score, doc_id is None, doc_id))
    return [(-s, i) for s, _, i in sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k]]


@pytest.mark.parametrize("indexed", [7, 20_000])
def test_search_equals_plain_scoring(spark, monkeypatch, indexed):
    monkeypatch.setattr(search, "INDEXED_DOCUMENTS", indexed)
    # Few distinct words and many equal texts, so that scores tie; odd letters keep their case.
    texts = [(i, " ".join(prose(i % 90, 1 + i % 60).split())[: 7 * (i % 50)]) for i in range(500)]
    texts += [(900, None), (901, ""), (902, "Äb CD-ef"), (903, "äb cd"), (None, texts[77][1]), (77, texts[77][1])]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in texts], DOCS).repartition(4)
    queries = [prose(5, 40), prose(77, 12), "Äb cd", "?!", "", prose(5, 40), texts[50][1] * 400]
    got = defaultdict(list)
    for r in search.ranked_search(docs, queries, 10).collect():
        got[r["query"]].append((r["rank"], r["score"], r["doc_id"]))
    for q, query in enumerate(queries):
        expected = [(n + 1, *hit) for n, hit in enumerate(plain_search(texts, query, 10))]
        assert sorted(got[q], key=lambda x: x[0]) == expected


def test_items_keep_their_ids_and_repeats(spark):
    docs = documents(spark, {1: "ab cd", 2: "cd ef gh", 3: "xy"})
    items = spark.createDataFrame([(5, "ab"), (5, "ab"), (None, "ef"), (6, None)], "item_id bigint, text string")
    got = search.search_items(docs, items, block=2).collect()
    assert Counter((r["item_id"], r["rank"], r["doc_id"]) for r in got) == {(5, 1, 1): 2, (None, 1, 2): 1}


def test_report_equals_running_every_order(spark):
    rng, rows, labels = random.Random(4), [], []
    for i in range(300):
        text = " ".join(rng.choice(["ab", "cd", "EF", "g#"][: rng.choice([2, 3, 4])]) + str(rng.randrange(400)) for _ in range(rng.choice([2, 230])))
        text = " ".join([text.split(" ")[0]] * 300) if i % 7 == 0 else text
        rows.append((i, rows[rng.randrange(len(rows))][1] if i % 3 == 2 else text, "en", rng.choice(["x", "y", "", None]), 0))
        labels += [(i, rng.randrange(2), rng.randrange(2))] if i % 2 else []
    rows += [(None, rows[0][1], "en", "x", 0), (400, None, "en", "x", 0), (401, "", "en", "y", 0)]
    labels = {i: (good, toxic) for i, good, toxic in labels}

    def fails(doc_id, text):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        earlier = [i for i, t, *_ in rows if (t or "") == text and i is not None and (doc_id is None or i < doc_id)]
        return {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": bool(earlier),
        }

    failed = [(part or "", fails(i, t), labels.get(i, (0, 0))) for i, t, _, part, _ in rows]
    expected, shares = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in ("x", "y", ""):
            left = [(f, l) for p, f, l in failed if p == part]
            everything = left
            for step, name in enumerate(order, 1):
                out = [(f, l) for f, l in left if f[name]]
                left = [(f, l) for f, l in left if not f[name]]
                shares[part, name] += len(out)
                expected[part, order, step] = (
                    len(left), len(out), sum(f[name] for f, _ in everything) - len(out),
                    sum(f[name] and sum(f.values()) == 1 for f, _ in everything), sum(l[0] for _, l in out), sum(l[1] for _, l in out),
                )
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    known = spark.createDataFrame([(i, *l) for i, l in labels.items()], "doc_id bigint, quality int, toxic int")
    got = audit.filter_report(docs.withColumn("part", docs.lang), known).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:9] for r in got} == expected
    assert all(r["shapley"] == shares[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
