"""Exact top-k search by inner product over a vector-approximation file.

Every vector is stored twice: as cells of a coarse grid, one byte for each component, and
exactly. A query first scans the cells, which bound each vector's score from above and below.
Then it reads exact vectors in the order of their bounds until no vector left can reach the
kth best score. Vectors lie in blocks, and so do queries; every query block meets every vector
block once, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 3  # a cell spans 8 whole numbers
_LIMIT = 1 << 24  # below it, sums of products are exact


def whole_vectors(vectors: DataFrame, vec_id: str, components: str, factor: int) -> DataFrame:
    """(vec_id, vector): each component times ``factor``, rounded down to a whole number.

    Vectors that are null, empty or hold a null or non-finite component are left out, as are rows
    without an id. A result of 2**24 or more in size is an error, as sums of products could overflow.
    Repeated rows count once; of different vectors with one id, the smallest in order counts.
    """
    x = F.col(components).cast("array<double>")
    # The comparison is false for infinities and, as NaN counts as largest, for NaN.
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    too_large = F.raise_error(F.lit(f"a vector has a component of {_LIMIT / factor:g} or more in size; use a smaller factor"))

    def whole(c: Column) -> Column:
        return F.when(F.abs(c) < _LIMIT / factor, F.floor(c * factor).cast("int")).otherwise(too_large)

    return vectors.where(F.col(vec_id).isNotNull() & x.isNotNull() & usable & (F.size(x) > 0)) \
        .groupBy(F.col(vec_id).alias("vec_id")) \
        .agg(F.min(F.transform(x, whole)).alias("vector"))


def _in_blocks(vectors: DataFrame, blocks: int) -> DataFrame:
    """Vectors of one length dealt into ``blocks``: size, block, ids and values (binary)."""
    def pack(group: pa.Table) -> pa.Table:
        ids, values = group.column("vec_id").to_numpy(), group.column("vector").combine_chunks().flatten().to_numpy()
        return pa.table({"size": group.column("size").slice(0, 1), "block": group.column("block").slice(0, 1),
                         "ids": [ids.astype("<i8").tobytes()], "values": [values.astype("<i4").tobytes()]})

    return vectors.select("vec_id", "vector", F.size("vector").alias("size"),
                          F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")) \
        .groupBy("size", "block").applyInArrow(pack, "size int, block int, ids binary, values binary")


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's k best vectors in a block, ties to smaller ids."""
    order = np.argsort(ids)
    vectors, ids = vectors[order], ids[order]
    # The vector-approximation file: a cell number for each component, and the cell's middle.
    cells = vectors >> CELL_BITS
    half = ((1 << CELL_BITS) - 1) / 2
    middles = (cells << CELL_BITS).astype(np.float64) + half
    for start in range(0, len(queries), 256):
        some = queries[start:start + 256]
        score = some.astype(np.float64) @ middles.T
        reach = np.abs(some).sum(1, dtype=np.float64) * half
        # Rounding of the sums above, on the safe side.
        reach += 1e-9 * (np.abs(score).max(1, initial=0) + reach) + 1
        score[query_ids[start:start + 256, None] == ids] = -np.inf
        for query, query_id, middle, error in zip(some, query_ids[start:start + 256].tolist(), score, reach):
            count = min(k, int(np.isfinite(middle).sum()))
            if not count:
                continue
            # The kth best lower bound rules out every vector whose upper bound is below it.
            least = np.partition(middle, len(middle) - count)[len(middle) - count] - error
            open_ = np.flatnonzero(middle + error >= least)
            open_ = open_[np.argsort(-middle[open_], kind="stable")]
            best: list[tuple[int, int]] = []
            for i in range(0, len(open_), 64):
                if len(best) == count and middle[open_[i]] + error < -best[-1][0]:
                    break
                rows = open_[i:i + 64]
                exact = vectors[rows] @ query
                best = sorted([*best, *zip((-exact).tolist(), ids[rows].tolist())])[:count]
            for negative, vec_id in best:
                yield query_id, vec_id, -negative


def top_k(vectors: DataFrame, is_query: Column, k: int, block_rows: int = 8_192) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query, ties to smaller ids.

    ``vectors`` is a table from ``whole_vectors``; queries are its rows that meet ``is_query``, and
    each is compared with every row but itself. Only vectors of the same length are compared. A
    query with fewer than k others gets them all.
    """
    total = vectors.count()
    blocks = -(-total // block_rows) or 1
    queries = vectors.where(is_query)
    asked = _in_blocks(queries, -(-queries.count() // block_rows) or 1) \
        .select("size", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
                F.col("values").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    # One row for each pair of blocks; grouping by the pair hands them to Python one at a time.
    # Queries are copied for every block, which Spark's estimate of their size leaves out. The hint keeps
    # it from collecting all copies in order to broadcast them.
    pairs = asked.join(_in_blocks(vectors, blocks).hint("merge"), ["size", "block"])

    def search(pair: pa.Table) -> pa.Table:
        size = pair.column("size")[0].as_py()
        query_ids, queries, ids, values = (
            np.frombuffer(pair.column(c)[0].as_py(), kind)
            for c, kind in (("query_ids", "<i8"), ("queries", "<i4"), ("ids", "<i8"), ("values", "<i4")))
        found = search_block(queries.astype(np.int64).reshape(-1, size), query_ids,
                             values.astype(np.int64).reshape(-1, size), ids, k)
        return pa.table([pa.array(c, pa.int64()) for c in list(zip(*found)) or [[], [], []]],
                        names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.groupBy("size", "block", "query_block") \
        .applyInArrow(search, "query_id long, vec_id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
