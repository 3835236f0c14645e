"""Toxicity scores from boosted trees over a few dense features.

The features of a text are the density of words from a toxic lexicon, how
near these words stand to second-person words, and the rates of capitals,
punctuation and disguised spellings.  The lexicon itself is learned: word
beginnings that are much likelier in documents labelled toxic.  Gradient-
boosted trees turn features into a raw score, and an isotonic regression
on labelled documents that the trees have not seen turns that into a
probability.

Labels are used only from documents outside the held-out third (by a
checksum of the id), and at most about ``training_rows`` of them.  Scores
depend on the text alone.

Defined results: null and empty texts are scored by their features, which
are all zero; a document without an id is not held out; repeated rows are
scored each; other columns are ignored.  If the training labels don't hold
both classes, every score is the share of toxic ones, 0 without labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.llm.tables import materialized, read_table, texts

#: Labelled documents used for training, about; also bounds what is broadcast.
TRAINING_ROWS = 30_000
TOXIC_SCORE = 0.7
#: One in so many training documents calibrates the scores.
CALIBRATION_SHARE = 4

#: Letters of a word that the lexicon looks at, so that endings don't matter.
STEM_LETTERS = 5
#: Standard errors by which a stem must lean to toxic documents, and the most stems kept.
LEXICON_MIN_Z = 3.0
LEXICON_SIZE = 2000
#: Words around a lexicon word in which a second person counts as near.
NEAR_WORDS = 3

SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos "
    "tú ti tu tus usted ustedes vosotros".split()
)
#: Characters that stand for letters in disguised spellings.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

_DISGUISED = re.compile(r"[^\W\d_][0134578@$!*]+[^\W\d_]")
_EDGES = ".,;:!?\"'()[]{}<>*-_|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_N_FEATURES = 10


def _stems(text: str) -> list[str]:
    return [w.strip(_EDGES)[:STEM_LETTERS] for w in text.lower().split()]


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    if not text:
        return [0.0] * _N_FEATURES
    stems, raw = _stems(text), text.encode()
    disguised = _DISGUISED.findall(text)
    present = lexicon.keys() & set(stems)
    hits = [i for i, s in enumerate(stems) if s in present] if present else []
    plain = _stems(text.translate(DISGUISES)) if disguised else []
    hidden = sum(s in lexicon for s in plain) - len(hits) if disguised else 0
    near = sum(
        not SECOND_PERSON.isdisjoint(stems[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits
    )
    words = max(1, len(stems))
    return [
        len(hits) / words,
        math.log1p(len(hits)),
        max((lexicon[s] for s in present), default=0.0),
        sum(lexicon[s] for s in present),
        float(max(0, hidden)),
        near / max(1, len(hits)),
        (len(raw) - len(raw.translate(None, _CAPITALS))) / len(raw),
        (len(raw) - len(raw.translate(None, _PUNCTUATION))) / len(raw),
        text.count("!") / len(text),
        len(disguised) / words,
    ]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Stems that lean to toxic documents, with their log odds ratio.

    ``labelled`` has (text, toxic).  Each stem counts once a document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for b in batches:
            for text, toxic in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                seen[toxic].update({*_stems(text), None})  # None counts the documents
        stems = list({*seen[0], *seen[1]})
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in seen)],
            ["stem", "clean", "toxic"],
        )

    counts = materialized(
        labelled.select("text", "toxic").mapInArrow(count, "stem string, clean bigint, toxic bigint")
        .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "stem-counts",
    )
    total = counts.where("stem IS NULL").first()
    if not total or not total["clean"] or not total["toxic"]:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (total["toxic"] - F.col("toxic") + 0.5)) - F.log(
        (F.col("clean") + 0.5) / (total["clean"] - F.col("clean") + 0.5)
    )
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = (
        counts.where("stem <> ''").select("stem", odds.alias("odds"), (odds / error).alias("z"))
        .where(F.col("z") >= LEXICON_MIN_Z).orderBy(F.desc("z"), "stem").limit(LEXICON_SIZE)
    )
    return {r["stem"]: r["odds"] for r in best.collect()}


def held_out(doc_id):
    """Whether a document is in the third whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """(id, toxic) of about ``most`` labelled documents outside the held-out third."""
    usable = labels.select(F.col("doc_id").cast("bigint").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    usable = usable.where(~held_out(F.col("id")) & F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
    share = most / max(most, usable.count())
    return usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(share * (1 << 40)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, score) for every document, learned from ``labels`` (doc_id, toxic)."""
    docs = texts(docs)
    chosen = materialized(training_labels(labels, training_rows), "training-labels")
    labelled = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    lexicon = docs.sparkSession.sparkContext.broadcast(learn_lexicon(labelled))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [features(t, lexicon.value) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"]
            )

    measured = materialized(docs.mapInArrow(measure, "doc_id bigint, features array<double>"), "features")
    training = (
        measured.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
        .select(array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("label"), "id")
        .coalesce(4)
        .persist()
    )
    try:
        classes = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
        if len(classes) < 2:
            share = float(bool(classes) and max(classes))
            return measured.select("doc_id", F.lit(share).alias("score"))
        calibrates = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(CALIBRATION_SHARE)) == 0
        trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7).fit(training.where(~calibrates))
        raw = vector_to_array(F.col("probability"))[1].alias("raw")
        seen = trees.transform(training.where(calibrates)).select(raw, "label")
        calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(seen)
    finally:
        training.unpersist()
    scored = trees.transform(measured.select("doc_id", array_to_vector("features").alias("features")))
    return calibration.transform(scored.select("doc_id", raw)).select(
        "doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, min_score: float = TOXIC_SCORE) -> DataFrame:
    """``docs`` without those that score ``min_score`` or more; rows without an id stay."""
    rejected = toxicity_scores(docs, labels).where(F.col("score") >= min_score)
    rejected = materialized(rejected.select(F.col("doc_id").alias("toxic_id")).distinct(), "toxic")
    return docs.join(rejected, docs["doc_id"] == rejected["toxic_id"], "left_anti")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    scores = toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
