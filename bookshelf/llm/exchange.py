"""Questions that blocks of texts ask about keys, answered where all blocks with the same key meet.

A block holds some thousand texts. It asks about each of its distinct keys once, however often it has
it, so a very common key is one entry of each block's question. Keys are dealt to buckets by their
first bits, and answers go back to the blocks in the order of the keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookshelf.llm.stored import stored

REQUEST = "bucket long, block long, keys binary, values binary"


def pack(values: np.ndarray) -> bytes:
    """An array compressed by the place of its bytes; most numbers here are small."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def word_blocks(docs: DataFrame, block_chars: int, lower: bool = False, end_mark: bool = False) -> DataFrame:
    """Stored blocks of about ``block_chars`` characters: the words of some texts as numbers, and the list of words.

    ``docs`` has an id, a text and, if wanted, a mark (true or false) for each document. Words are runs
    without ASCII white space, with A-Z in lower case if ``lower``. With ``end_mark`` each text ends with a
    space as one more word. A null text counts as empty. Frequent words have low numbers, which take less space.
    """
    small = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))) if lower else None

    def block(number: int, ids: list, marks: list, lengths: list, words: list[bytes]) -> pa.RecordBatch:
        coded = pa.array(words, pa.binary()).dictionary_encode()
        numbers = coded.indices.to_numpy()
        order = np.argsort(-np.bincount(numbers, minlength=len(coded.dictionary)), kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        listed = coded.dictionary.take(pa.array(order)).to_pylist()
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.array([ids], pa.list_(pa.int64())),
            pa.array([marks], pa.list_(pa.bool_())), pa.array([lengths], pa.list_(pa.int64())),
            pa.array([pack(rank[numbers])]), pa.array([zstandard.compress(b"\n".join(listed), 3)])],
            names=["block", "ids", "marks", "lengths", "tokens", "words"])

    def read(batches):
        number, size, ids, marks, lengths, words = 0, 0, [], [], [], []
        for batch in batches:
            own_marks = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * len(batch)
            for doc_id, text, mark in zip(batch.column(0).to_pylist(), batch.column(1), own_marks):
                data, before = (text.as_py() or "").encode(), len(words)
                words += (data.translate(small) if lower else data).split()
                if end_mark:
                    words.append(b" ")
                ids.append(doc_id)
                marks.append(mark)
                lengths.append(len(words) - before)
                size += len(data) + 1
                if size >= block_chars:
                    yield block(number, ids, marks, lengths, words)
                    number, size, ids, marks, lengths, words = number + 1, 0, [], [], [], []
        if ids:
            yield block(number, ids, marks, lengths, words)

    return stored(docs.mapInArrow(read, "block long, ids array<long>, marks array<boolean>, lengths array<long>, "
                                        "tokens binary, words binary"), "word-blocks")


def block_words(row: dict) -> tuple[list[bytes], np.ndarray]:
    """The words of a block by number, and the hash of each."""
    words = zstandard.decompress(row["words"]).split(b"\n")
    return words, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of each pair of 64-bit values."""
    mixed = before * np.uint64(0x9E3779B97F4A7C15) ^ word
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def bucket_cuts(keys: np.ndarray, bucket_bits: int) -> list[int]:
    """Where each bucket begins in ascending ``keys``, and where the last one ends."""
    buckets = (keys >> np.uint64(64 - bucket_bits)).astype(np.int64)
    return np.searchsorted(buckets, np.arange((1 << bucket_bits) + 1)).tolist()


def requests(block: int, keys: np.ndarray, values: np.ndarray, bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """Requests for the sums of ``values`` (a row for each key) over all blocks, one for each bucket.

    The first bits of a key are its bucket, and the next 48 are sent in ascending order, as differences.
    The columns of ``values`` are sent one after the other.
    """
    order = np.argsort(keys, kind="stable")
    cuts = bucket_cuts(keys[order], bucket_bits)
    short = (keys[order] << np.uint64(bucket_bits)) >> np.uint64(16)
    rows = [(b, block, pack(np.diff(short[i:j], prepend=np.uint64(0))), pack(values[order[i:j]].ravel("F")))
            for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                     names=["bucket", "block", "keys", "values"])


def by_block(answers: DataFrame, name: str, *columns: str) -> DataFrame:
    """Each block's answers, in the order of its requests."""
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", *columns))).alias(name))
