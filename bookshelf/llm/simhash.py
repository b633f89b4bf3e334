"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits, and near copies differ in few of them. Over all 64 bits, random
fingerprints lie at nearly the same Hamming distance from any vantage point, so a tree over
them can prune next to nothing. The trees here look at a few *sections* of the bits each:
fingerprints at most k bits apart must agree in at least ``SECTIONS - k`` sections, so one of
the trees finds them at distance 0 of each other. The triangle inequality then says that they
lie equally far from every vantage point of that tree: all other branches are pruned, and no
shard overlaps another. Inside a shard, a tree over all 64 bits finds the exact pairs: what
lies within k bits of a vantage point is linked to it, and only what lies up to 2k bits away
can be linked to those and is compared with them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookshelf.llm.stored import rows_with_keys, stored
from bookshelf.operators.components import connected_components

BITS = 64
VANTAGE_POINTS = 12  # in each tree; enough to tell nearly all patterns of its sections apart
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a whole text (null or without words: 0).

    Words are runs without ASCII white space, with A-Z in lower case. Each shingle of
    ``shingle_words`` words votes with its 64-bit hash, repeats included; a text with fewer words
    is one shingle. A bit is set if more than half of the hashes have it.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    n = max(len(words) - shingle_words + 1, 1)
    ends = (starts + lengths)[-n:]
    votes = np.zeros(BITS, np.int64)
    for k in range(0, n, _SHINGLES_AT_ONCE):
        pairs = zip(starts[k:min(k + _SHINGLES_AT_ONCE, n)].tolist(), ends[k:k + _SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[i:j], 42) for i, j in pairs], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """``simhash`` of a text column, as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def _trees(max_bits: int) -> list[tuple[np.uint64, np.ndarray]]:
    """Each tree's mask and vantage points: one for every choice of sections that can agree."""
    sections = max_bits + 2
    edges = np.linspace(0, BITS, sections + 1).astype(int).tolist()
    masks = [sum(1 << b for b in range(i, j)) for i, j in zip(edges, edges[1:])]
    points = np.random.default_rng(7).integers(0, 2 ** 64, VANTAGE_POINTS, np.uint64)
    return [(np.uint64(a | b), points) for a, b in combinations(masks, 2)]


def _shards(prints: DataFrame, max_bits: int) -> DataFrame:
    """(shard, fingerprint): each fingerprint once for every tree, with the branch it lies in."""
    def place(batches):
        trees = _trees(max_bits)
        for batch in batches:
            own = batch.column(0).to_numpy()
            for number, (mask, points) in enumerate(trees):
                shard = np.full(len(own), number, np.uint64)
                for point in points:
                    distance = np.bitwise_count((own.view(np.uint64) ^ point) & mask)
                    shard = shard * np.uint64(31) + distance
                yield pa.RecordBatch.from_arrays([pa.array(shard.view(np.int64)), pa.array(own)],
                                                 names=["shard", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(place, "shard long, fingerprint long")


def link_shard(own: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all of ``own`` (distinct, unsigned) that pairs within ``max_bits`` bits join."""
    links, tile = [], 1 << 12
    while len(own) > 1:
        distance = np.bitwise_count(own ^ own[0])
        near, far = own[distance <= max_bits], own[distance > max_bits]
        links += [(int(own[0]), int(p)) for p in near[1:]]
        if len(near) > 1:
            border = own[(distance > max_bits) & (distance <= 2 * max_bits)]
            for i in range(0, len(border), tile):
                points, open_ = border[i:i + tile], np.ones(min(tile, len(border) - i), bool)
                for j in range(1, len(near), tile):
                    if not open_.any():
                        break
                    close = np.bitwise_count(points[open_][:, None] ^ near[None, j:j + tile]) <= max_bits
                    hit = close.any(1)
                    which = np.flatnonzero(open_)[hit]
                    links += zip(points[which].tolist(), near[j + close[hit].argmax(1)].tolist())
                    open_[which] = False
        own = far
    return links


def fingerprint_links(prints: DataFrame, max_bits: int, shard_rows: int = 2_048) -> DataFrame:
    """Links (a, b) that connect all fingerprints (distinct, 64-bit) within ``max_bits`` bits.

    Not every pair is listed: within a shard a link is left out if others connect its ends. A
    shard of more than ``shard_rows`` fingerprints is dealt into tiles, and each pair of tiles is
    searched by itself, so that a large group of near copies is spread over many tasks.
    """
    placed = _shards(prints, max_bits)
    large = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("_n"))
    tiles = F.ceil(F.col("_n") / shard_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    dealt = placed.join(large.where(F.col("_n") > 1), "shard").withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), tiles - 1))) \
        .select("shard", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"),
                "fingerprint").repartition("shard", "low", "high").sortWithinPartitions("shard", "low", "high")

    def search(batches):
        held: list[np.ndarray] = []
        key = None

        def links(parts):
            found = link_shard(np.unique(np.concatenate(parts)).view(np.uint64), max_bits)
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        for batch in batches:
            *keys, own = (c.to_numpy() for c in batch.columns)
            if not len(own):
                continue
            keys = np.column_stack(keys)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()]
            for i, j in zip(starts, [*starts[1:], len(own)]):
                if key is None or (keys[i] != key).any():
                    if sum(map(len, held)) > 1:
                        yield links(held)
                    held, key = [], keys[i]
                held.append(own[i:j])
        if sum(map(len, held)) > 1:
            yield links(held)

    return dealt.mapInArrow(search, "a long, b long").distinct()


def duplicate_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` (doc_id, fingerprint and any others) with ``group`` and ``component_id``.

    A group is all documents reachable over fingerprints at most ``max_bits`` bits apart, named by
    one of these. ``component_id`` is its smallest doc_id, null if none of its documents has one;
    groups can share it if documents share an id. ``prints`` is read several times, so
    it should be a stored table. Repeated rows keep their place; an empty table stays empty.
    """
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_lowest"))
    groups = connected_components(fingerprint_links(lowest.select("fingerprint"), max_bits)) \
        .withColumnRenamed("node", "fingerprint")
    roots = lowest.join(groups, "fingerprint", "left") \
        .withColumn("group", F.coalesce("component", "fingerprint"))
    smallest = roots.groupBy("group").agg(F.min("_lowest").alias("component_id"))
    return prints.join(roots.join(smallest, "group").select("fingerprint", "group", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, path: str, shingle_words: int, max_bits: int) -> DataFrame:
    """One document of each group of near duplicates, with its columns as they are.

    The one with the smallest doc_id stays; among rows that share it, or in a group without
    any, the first one read. ``path`` is a new shared folder, in which the fingerprinted documents
    are stored so that all steps see the same rows.
    """
    docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("doc_id"),
                F.monotonically_increasing_id().alias("row"),
                fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")) \
        .write.option("compression", "zstd").parquet(path)
    printed = docs.sparkSession.read.parquet(path)
    grouped = duplicate_groups(printed.select("doc_id", "row", "fingerprint"), max_bits)
    kept = grouped.groupBy("group").agg(
        F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    dropped = stored(grouped.select("row").join(kept.select("row"), "row", "left_anti"), "dropped-rows")
    # Most documents stay, and stay where they are.
    some, others = rows_with_keys(printed, dropped, "row")
    return others.unionByName(some.join(dropped, "row", "left_anti")).select("doc.*")
