"""Token-id files: Simple-8b words in blocks that decode without a loop.

Each 64-bit word holds a 4-bit selector and 60 bits of data. The selector says how many
ids the word packs and how wide each is, from 60 ids of one bit to one id of 60 bits. An
id of 60 bits or more is an *escape*: its word points into a short list of plain ids that
the block carries. Documents start at a new word, and a block lists where each starts, so
one document can be read alone and a whole block decodes with a few array operations per
selector.

The files are Parquet tables of blocks, written and read by Spark, in ascending order of
document id over all files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookshelf.llm.tokens import word_encoder

# Selectors 0 to 13: ids in a word, and bits of each. Selector 14 marks an escape.
PACKINGS = ((1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4),
            (20, 3), (30, 2), (60, 1))
ESCAPE = 14
_COUNTS = np.array([n for n, _ in PACKINGS] + [1, 0])
_BITS = np.array([bits for _, bits in PACKINGS])
_DATA = np.uint64((1 << 60) - 1)
_LIMITS = np.array([1 << bits for _, bits in PACKINGS[:0:-1]], np.uint64)
# The last selector for a word with so many ids left in its document.
_LAST_SELECTOR = np.searchsorted(_COUNTS[:len(PACKINGS)], np.arange(_COUNTS.max() + 1), side="right").astype(np.int8) - 1

BLOCK_SCHEMA = ("part int, first_id_no long, doc_ids array<long>, n_ids array<long>, word_starts array<long>, "
                "words binary, escapes binary")


def encode_ids(ids: np.ndarray, lengths: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids (any unsigned 64-bit values) into words; returns the words and the escaped ids.

    ``lengths`` are those of the documents that the ids belong to, by default one. No word holds ids of two.
    """
    if not len(ids):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    ids = ids.astype(np.uint64)
    wide = ids > _DATA
    lengths = np.array([len(ids)]) if lengths is None else lengths
    # The last selector whose width holds each id, then the last one that fits all ids of a word that starts
    # there. Whatever fits a selector fits the one before it, so each window grows from the last one.
    least = np.full(len(ids) + _COUNTS.max(), len(PACKINGS), np.int8)
    least[:len(ids)] = len(_LIMITS) - np.searchsorted(_LIMITS, ids, side="right")
    best = np.zeros(len(ids), np.int8)
    for selector in range(1, len(PACKINGS)):
        further = PACKINGS[selector][0] - PACKINGS[selector - 1][0]
        least = np.minimum(least[:-further], least[further:])
        fits = least[:len(ids)] >= selector
        if not fits.any():
            break
        best += fits
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(ids))
    best = np.minimum(best, _LAST_SELECTOR[np.minimum(left, len(_LAST_SELECTOR) - 1)])
    # Walk from word to word.
    steps, starts, at = _COUNTS[best].tolist(), [], 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = best[starts]
    counts = _COUNTS[selectors]
    shifts = (np.arange(len(ids)) - np.repeat(starts, counts)) * np.repeat(_BITS[selectors], counts)
    words = np.bitwise_or.reduceat(ids << shifts.astype(np.uint64), starts) | selectors.astype(np.uint64) << np.uint64(60)
    escapes = ids[wide]
    if len(escapes):
        words[wide[starts]] = (np.uint64(ESCAPE) << np.uint64(60)) + np.arange(len(escapes), dtype=np.uint64)
    return words, escapes


def decode_ids(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that ``encode_ids`` packed, for any run of whole words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors).tolist():
        here = selectors == selector
        if selector == ESCAPE:
            ids[starts[here]] = escapes[(words[here] & _DATA).astype(np.int64)]
            continue
        count, bits = PACKINGS[selector]
        data, at = words[here] & _DATA, starts[here]
        for k in range(count):
            ids[at + k] = (data >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return ids


def _blocks(documents: Iterable[tuple[int | None, np.ndarray]], ids_per_block: int) -> Iterator[dict]:
    """Group (doc_id, ids) into blocks of at least ``ids_per_block`` ids; the last may be smaller."""
    done, doc_ids, arrays, size = 0, [], [], 0

    def block() -> dict:
        lengths = np.array([len(a) for a in arrays])
        words, escapes = encode_ids(np.concatenate(arrays), lengths)
        counts = _COUNTS[(words >> np.uint64(60)).astype(np.int64)]
        return {"first_id_no": done, "doc_ids": doc_ids, "n_ids": lengths.tolist(),
                "word_starts": np.searchsorted(np.cumsum(counts) - counts, np.cumsum(lengths) - lengths).tolist(),
                "words": words.astype("<u8").tobytes(), "escapes": escapes.astype("<u8").tobytes()}

    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        arrays.append(ids)
        size += len(ids)
        if size >= ids_per_block:
            yield block()
            done, doc_ids, arrays, size = done + size, [], [], 0
    if doc_ids:
        yield block()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, ids_per_block: int = 65_536) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write its ids to ``path``.

    Each document's ids end with ``end_id``. A null text counts as empty. Documents stand in
    ascending order of doc_id; rows that share one are ordered by a hash of their text, and
    rows without a doc_id come first. Other columns are ignored. An empty table gives files
    without blocks.
    """
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
               .repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").drop("_tie"))
    schema = pa.schema([("part", pa.int32()), ("first_id_no", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_ids", pa.list_(pa.int64())), ("word_starts", pa.list_(pa.int64())),
                        ("words", pa.binary()), ("escapes", pa.binary())])
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()

        def documents():
            for batch in batches:
                texts = (t.as_py() for t in batch.column(1))
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_stream(texts)):
                    yield doc_id, np.frombuffer(ids + end, "<u4")

        for block in _blocks(documents(), ids_per_block):
            yield pa.RecordBatch.from_pylist([block | {"part": part}], schema=schema)

    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it) and ids.

    ``ids`` is binary: little-endian unsigned 32-bit values. The parts' offsets have one row
    for each file written, so they are small enough to send to every executor.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("part", F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")) \
        .groupBy("part").agg(F.sum("n").alias("n"))
    offsets = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def unpack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                part_start, first, doc_ids, lengths, _, words, escapes = (c[i].as_py() for c in batch.columns)
                ids = decode_ids(np.frombuffer(words, "<u8"), np.frombuffer(escapes, "<u8")).astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(starts + part_start + first),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(offsets), "part") \
        .select("part_start", "first_id_no", "doc_ids", "n_ids", "word_starts", "words", "escapes") \
        .mapInArrow(unpack, "doc_id long, start long, ids binary")
