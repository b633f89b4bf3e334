"""Best-two-fit packing of token pieces into sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so a packing of all pieces is
described by how often each *pattern* of lengths is used. The plan is made from the number
of pieces of each length alone, a table that never outgrows the sequence length, and says
which pieces of a length go where. Each task numbers the pieces of a length that it cuts, and
Spark joins them to the plan by that number and the pieces of the tasks before. The result is
the packing of the whole table, however it is partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookshelf.llm.stored import stored
from bookshelf.llm.tokens import word_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, part int, number long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_bytes: int = 4) -> DataFrame:
    """Token pieces of every whole text: doc_id, piece (from 0), start, length and ids.

    A document's ids end with ``end_id``; a null text counts as empty. Only documents longer
    than ``capacity`` are cut, into pieces of that length after a first one with the rest.
    ``ids`` is binary: little-endian unsigned values of ``id_bytes`` bytes, 4 or 2; an id that
    doesn't fit is an error. ``part`` is the task that cut the piece, and ``number`` counts its pieces
    of that length from 0. Repeated rows and null ids are kept as they come; other columns are
    ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def narrow(ids: bytes) -> bytes:
        values = np.frombuffer(ids, "<u4")
        if values.max() >= 1 << 8 * id_bytes:
            raise ValueError(f"token id {values.max()} needs more than {id_bytes} bytes")
        return values.astype(f"<u{id_bytes}").tobytes()

    names = ["doc_id", "piece", "start", "length", "ids", "part", "number"]

    def cut(batches):
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        cut_so_far = [0] * (capacity + 1)
        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            rows, held = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_stream(texts)):
                ids = ids + end if id_bytes == 4 else narrow(ids + end)
                n = len(ids) // id_bytes
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, a, b - a, ids[a * id_bytes:b * id_bytes], part, cut_so_far[b - a]))
                    cut_so_far[b - a] += 1
                held += n
                if held >= 1_000_000:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    def _batch(rows):
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """The lengths of one sequence, taken from ``left`` (pieces left of each length)."""
    left = left.copy()
    lengths = np.arange(capacity + 1)
    taken, gap = [], capacity
    while gap and (fitting := np.flatnonzero(left[:gap + 1])).size:
        taken.append(int(fitting[-1]))
        left[taken[-1]] -= 1
        gap -= taken[-1]
    if gap:
        # Two pieces in place of the smallest, if they leave a smaller gap.
        room = gap + taken[-1]
        longest = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        first = np.flatnonzero(left[:room + 1])
        second = longest[np.minimum(room - first, first)]
        second = np.where((second == first) & (left[first] < 2), longest[np.maximum(first - 1, 0)], second)
        total = np.where(second > 0, first + second, 0)
        if len(total) and total.max() > taken[-1]:
            best = int(total.argmax())
            taken[-1:] = [int(first[best]), int(second[best])]
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple], int]:
    """Where the pieces of each length go, and the number of sequences.

    ``counts`` maps a length to its number of pieces. Each sequence is filled with the longest
    piece that fits, again and again; then its smallest piece makes way for two others if they
    fit its expanded gap more tightly. The same sequence is used as often as the counts allow,
    so the work depends on the number of lengths and not on the number of pieces. Slots are
    (length, from_no, to_no, sequence, per_sequence, offset): pieces number from_no up to to_no
    of that length lie in that and the next sequences, per_sequence in each, from offset on.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, slots, sequence = np.zeros_like(left), [], 0
    while left.any():
        lengths, each = np.unique(_fill(left, capacity), return_counts=True)
        times = int((left[lengths] // each).min())
        offset = 0
        for length, k in zip(lengths.tolist(), each.tolist()):
            slots.append((length, int(used[length]), int(used[length]) + k * times, sequence, k, offset))
            offset += k * length
        used[lengths] += each * times
        left[lengths] -= each * times
        sequence += times
    return slots, sequence


def _place(pieces: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """What ``pack_pieces`` gives, in two tables: pieces that share sequences, and those that fill one."""
    spark = pieces.sparkSession
    full, short = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    counts = stored(short.groupBy("length", "part").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots, sequences = plan_sequences(lengths, capacity)

    before = stored(counts.select("length", "part", (
        F.sum("_n").over(Window.partitionBy("length").orderBy("part")) - F.col("_n")).alias("_before")), "pieces-before")
    numbered = short.join(before, ["length", "part"]).withColumn("_no", F.col("number") + F.col("_before"))
    plan = spark.createDataFrame(
        slots, "_length long, _from long, _to long, _sequence long, _each long, _offset long")
    own = F.col("_no") - F.col("_from")
    # The plan has a few rows for each length below the capacity, whatever the size of the table.
    placed = numbered.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_no") >= F.col("_from"))
                           & (F.col("_no") < F.col("_to"))) \
        .withColumn("sequence_id", F.col("_sequence") + F.floor(own / F.col("_each"))) \
        .withColumn("offset", F.col("_offset") + own % F.col("_each") * F.col("length"))
    alone = full.withColumn("sequence_id", F.monotonically_increasing_id() + sequences) \
        .withColumn("offset", F.lit(0).cast("long"))
    columns = [*(c for c in pieces.columns if c not in ("part", "number")), "sequence_id", "offset"]
    return placed.select(*columns), alone.select(*columns)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into sequences of at most ``capacity``.

    ``pieces`` is read several times, so it must be a stored table. It needs a column ``length``
    from 1 to ``capacity``, and ``part`` and ``number`` as ``cut_documents`` gives them, which are left
    out of the result. An empty table stays empty.
    """
    placed, alone = _place(pieces, capacity)
    return placed.unionByName(alone)


def pack_documents(docs: DataFrame, path: str, tokenizer: str, end_id: int, capacity: int,
                   id_bytes: int = 4) -> DataFrame:
    """Cut every whole text of ``docs`` and pack it: sequence_id, length, doc_ids in order, and ids end to end.

    The pieces are stored in ``path``, a new shared folder. The packing is found from their lengths
    alone, and ids move only to be put together, which a piece that fills a sequence needn't. With ``id_bytes`` 2, for vocabularies of up to
    65,536 entries, half as much is moved and written.
    """
    cut_documents(docs, tokenizer, end_id, capacity, id_bytes).drop("piece", "start") \
        .write.option("compression", "zstd").parquet(path)
    placed, alone = _place(docs.sparkSession.read.parquet(path), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("_parts")).select(
        "sequence_id", "length", F.col("_parts.doc_id").alias("doc_ids"),
        F.aggregate("_parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
    return joined.unionByName(alone.select("sequence_id", "length", F.array("doc_id").alias("doc_ids"), "ids"))
