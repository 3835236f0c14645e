"""Packing documents into training sequences, shortest pack first over a length histogram.

Each document becomes its token ids and an end id.  Whole sequences are cut
off long documents; what remains is shorter than a sequence.  Only the
histogram of these lengths matters for packing them, so it is packed as
such: lengths are placed longest first, each time into the packs with the
least room that still fits, and packs of one pattern are handled as one
count.  The patterns are then joined back to the pieces by each piece's
rank among those of its length.

Each task packs its own documents, as many at once as fit its buffer, which
holds some thousands of sequences.  So nothing is shuffled or sent to the
driver, and only the last few sequences of a buffer have room left.

Defined results: null text is empty and gives a document of the end id
alone; a null id is packed like any other; repeated rows are packed each;
other columns are ignored.  Sequence ids are unique but leave gaps between
tasks.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgergraph.llm.tables import materialized, read_table, texts
from ledgergraph.llm.tokens import load_tokenizer, tokenizer_path

SEQUENCE_LENGTH = 2048
END_ID = 1
#: Words whose ids a worker keeps.
CACHED_WORDS = 400_000
#: Pieces that a task packs at once; 64 MB hold about 8,000 sequences.
BUFFER_BYTES = 64 << 20
#: Sequence ids hold the task above this many bits.
TASK_SHIFT = 33
PIECE = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]

#: Splits text as byte-level tokenizers do before they merge.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ODD_SPACING = re.compile(r"\s(?:\s|\Z)")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write bytes as letters: printable ones as
    themselves, the others as the letters from U+0100 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian 32-bit numbers.

    White space between two words starts the second word's first token, so
    words are encoded apart and their ids kept.  Texts with other spacing
    are encoded whole, and texts with a special token's string by the
    tokenizer's own library."""
    spec = json.loads(tokenizer)
    letters = _byte_of_letter()
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in w): i for w, i in spec["model"]["vocab"].items() if w not in special}
    merges = tiktoken.Encoding("words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    library = load_tokenizer(tokenizer)
    cache: dict[str, bytes] = {}

    def packed(text: str) -> bytes:
        return np.array(merges.encode_ordinary(text), "<u4").tobytes()

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            return np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _ODD_SPACING.search(text):
            return packed(text)
        first, *words = text.replace("\n", " \n").split(" ")
        out = [packed(first)]
        for w in words:
            ids = cache.get(w)
            if ids is None:
                ids = packed(w if w[0] == "\n" else f" {w}")
                if len(cache) < CACHED_WORDS:
                    cache[w] = ids
            out.append(ids)
        return b"".join(out)

    return encode


def token_pieces(
    batches: Iterator[pa.RecordBatch], encode: Callable[[str], bytes], length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Every document's ids, cut into pieces of at most ``length``, from batches (id, text)."""
    end, rows = np.array([end_id], "<u4").tobytes(), []
    for b in batches:
        for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            ids = encode(text) + end
            for at in range(0, len(ids), 4 * length):
                piece = ids[at : at + 4 * length]
                rows.append((doc_id, at // 4, len(piece) // 4, piece, zlib.crc32(piece), len(ids) // 4))
                if len(rows) >= 2000:
                    yield _batch(rows)
                    rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.binary() if n == "ids" else pa.int64() for n in PIECE]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], PIECE)


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Packing patterns with the number of packs of each: [(packs, ((length, copies), ...)), ...].

    Lengths go longest first.  Each joins the packs that are shortest so far;
    when none has room, new packs take as many copies as fit."""
    open_packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, packs: int, pattern: tuple) -> None:
        if packs:
            if not open_packs[room]:
                insort(rooms, room)
            open_packs[room].append((packs, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and rooms and rooms[-1] >= length:
            room = rooms[-1]
            packs, pattern = open_packs[room].pop()
            if not open_packs[room]:
                rooms.pop()
            copies = max(1, min(room // length, left // packs))
            used = min(packs, left // copies)
            put(room - copies * length, used, (*pattern, (length, copies)))
            put(room, packs - used, pattern)
            left -= used * copies
        copies = capacity // length
        put(capacity - copies * length, left // copies, ((length, copies),))
        put(capacity - left % copies * length, int(left % copies > 0), ((length, left % copies),))
    return [pack for room in sorted(open_packs) for pack in open_packs[room]]


def _places(packs: list[tuple[int, tuple]]) -> np.ndarray:
    """Columns: length, first rank, first sequence, offset, copies; by length and rank."""
    rows, sequence, ranks = [], 0, Counter()
    for n, pattern in packs:
        offset = 0
        for length, copies in pattern:
            rows.append((length, ranks[length], sequence, offset, copies))
            ranks[length] += n * copies
            offset += length * copies
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def place_pieces(size: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of pieces of the given sizes, sequences counted from 0."""
    sizes, n = np.unique(size, return_counts=True)
    rank = np.empty(len(size), np.int64)
    rank[np.argsort(size, kind="stable")] = np.arange(len(size)) - np.repeat(np.cumsum(n) - n, n)
    lengths, first, sequence, offset, copies = _places(plan_packs(dict(zip(sizes.tolist(), n.tolist())), capacity))
    slot = np.searchsorted((lengths << 32) + first, (size << 32) + rank, "right") - 1
    pack, copy = np.divmod(rank - first[slot], copies[slot])
    return sequence[slot] + pack, offset[slot] + copy * size


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    buffer_bytes: int = BUFFER_BYTES,
) -> DataFrame:
    """The pieces of all documents with their place in a sequence.

    ``ids`` holds a piece's tokens as little-endian 32-bit numbers, ``start``
    its place in its document, ``sequence_id`` and ``offset`` its place in
    the packed data.  Offsets leave no gaps."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_id = byte_level_encoder(tokenizer.value), TaskContext.get().partitionId() << TASK_SHIFT
        for held in _buffers(token_pieces(batches, encode, length, end_id), buffer_bytes):
            sequence, offset = place_pieces(np.concatenate([b.column(2).to_numpy() for b in held]), length)
            at = 0
            for b in held:
                own = slice(at, at := at + b.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.array(next_id + sequence[own]), pa.array(offset[own])],
                    [*PIECE, "sequence_id", "offset"],
                )
            next_id += int(sequence.max()) + 1

    schema = (
        "doc_id bigint, start bigint, length bigint, ids binary, ids_crc32 bigint, "
        "doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    # Written once: run again over rows in another order, a task would pack them differently.
    return materialized(texts(docs, id_col, text_col).mapInArrow(pack, schema), "packed")


def _buffers(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[pa.RecordBatch]]:
    held, size = [], 0
    for b in batches:
        held.append(b)
        size += b.nbytes
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    return pack_documents(
        read_table(spark, folder, "documents"), tokenizer_file or tokenizer_path("byte_bpe_50k.json")
    ).drop("ids")
