"""Token counts of whole texts, looked up rather than encoded.

White space ends every pre-token of the tokenizers served here, so a text's
count is the sum of its words' counts.  Two map-side tiers hold those:

* a compact table of the corpus's frequent words, built once and sent to
  every worker;
* a cache in each worker for all other words, which are encoded when they
  are first seen.

No word is ever shuffled.  To find the frequent words, each task counts its
own and passes on only those above a fixed share.  A word above that share
of the whole corpus is above it in at least one task, so none is missed,
and the table can't hold more than ``1 / share`` words at any corpus size.

Defined results: null text is empty and has no tokens; rows with a null id
are counted like any other; repeated rows give repeated results; other
columns are ignored.  Strings of special tokens inside a text are handled
as the library does by default.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgergraph.llm.tables import materialized, read_table, texts

#: Least share of all words that makes a word frequent; the table holds at most its inverse.
FREQUENT_SHARE = 2e-5
#: Distinct words a worker counts before it drops those that can't be frequent.
COUNTED_WORDS = 400_000
#: Words a worker's cache keeps; later words are still encoded, but not kept.
CACHED_WORDS = 300_000
TOKEN_LIMIT = 2048


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(tokenizer: str) -> Tokenizer:
    """The tokenizer of a JSON text, on one thread: Spark's tasks are the parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(tokenizer)


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def frequent_words(docs: DataFrame, share: float = FREQUENT_SHARE) -> dict[str, int]:
    """Words making up at least ``share`` of all words, with their counts.

    A task that meets more than ``COUNTED_WORDS`` distinct words lowers all
    counts together (Misra-Gries), which keeps every word above the share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = lowered = 0
        for b in batches:
            for text in b.column(1).to_pylist():
                words = _words(text)
                total += len(words)
                seen.update(words)
                if len(seen) > 2 * COUNTED_WORDS:
                    floor = sorted(seen.values(), reverse=True)[COUNTED_WORDS]
                    lowered += floor
                    seen = Counter({w: n - floor for w, n in seen.items() if n > floor})
        kept = [(w, n + lowered) for w, n in seen.items() if n + lowered >= share * total]
        yield pa.RecordBatch.from_pydict(
            {"word": [None, *(w for w, _ in kept)], "n": [total, *(n for _, n in kept)]},
            pa.schema([("word", pa.string()), ("n", pa.int64())]),
        )

    counted = materialized(texts(docs).mapInArrow(count, "word string, n bigint"), "word-counts")
    total = counted.where(F.col("word").isNull()).agg(F.sum("n")).first()[0] or 0
    frequent = (
        counted.where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= share * total)
    )
    return {r["word"]: r["n"] for r in frequent.collect()}


def word_lengths(tokenizer: str, words: list[str]) -> dict[str, int]:
    """Tokens per word, by the library.  ``tokenizer`` is the JSON of one that
    drops white space, so that words can be encoded apart."""
    library = load_tokenizer(tokenizer)
    if library.encode(" \n ", add_special_tokens=False).ids:
        raise ValueError("token counts by word need a tokenizer that drops white space")
    return dict(zip(words, map(len, library.encode_batch_fast(words, add_special_tokens=False))))


def token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    share: float = FREQUENT_SHARE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every document; see the module's notes."""
    docs = texts(docs, id_col, text_col)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    frequent = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, word_lengths(tokenizer, list(frequent_words(docs, share))))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = frequent.value
        library, cache = load_tokenizer(tokenizer), {}
        for b in batches:
            column, n_tokens = b.column(1), []
            for text in column.to_pylist():
                words = _words(text)
                n = 0
                misses = []
                for w in words:
                    length = known.get(w)
                    if length is None and (length := cache.get(w)) is None:
                        misses.append(w)
                    else:
                        n += length
                if misses:
                    lengths = [len(e) for e in library.encode_batch_fast(misses, add_special_tokens=False)]
                    n += sum(lengths)
                    if len(cache) < CACHED_WORDS:
                        cache.update(zip(misses, lengths))
                n_tokens.append(n)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pc.cast(pc.binary_length(column), pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counts = token_counts(
        read_table(spark, folder, "documents"), tokenizer_file or tokenizer_path("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
