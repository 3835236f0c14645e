"""Small document tables that the tests build."""

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int) -> str:
    """Invented words: a small vocabulary, but no repeated passages."""
    rng = random.Random(seed)
    return " ".join(rng.choice("ab cd efg hi jkl mno pq rst uvw xyz".split()) + str(rng.randrange(90)) for _ in range(words))


def documents(spark, texts: dict):
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)
