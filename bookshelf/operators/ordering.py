"""Distributed ordering helpers: consecutive numbering and top-k per group.

Both avoid moving a whole table or a whole group into one task. Numbering
range-partitions by the order key, numbers rows inside each partition and adds a
per-partition offset taken from a table with one row per partition. Top-k per
group first keeps k candidates per (group, salt) and ranks only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookshelf.session import checkpoint_root

_PID_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def number_rows(df: DataFrame, order_cols: list[str], name: str = "row_number",
                start: int = 1) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in ``order_cols`` order.

    The order key must be unique so that the numbering is deterministic. The
    range-partitioned, tagged rows are checkpointed once: the counts and the
    numbers then read the same partitions, whereas two evaluations could sample
    different range bounds from a shuffle whose row order is not fixed. The
    offsets table holds one row per partition, so broadcasting it is bounded by
    the partition count, not by the data.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.repartitionByRange(*order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_pid", F.shiftright("_pos", _PID_SHIFT)) \
                   .withColumn("_local", F.col("_pos") - F.shiftleft(F.col("_pid"), _PID_SHIFT)) \
                   .checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_offset")
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(start))
                  .drop("_pos", "_pid", "_local", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (a sort with a limit)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt_col: str, salts: int = 64, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    A group holding a large share of the rows is split over ``salts`` sub-groups
    (by hash of ``salt_col``); each keeps its own k best, and only those
    ``salts * k`` candidates per group meet in the final ranking.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn(rank_name, F.row_number().over(final).cast("int"))
                      .where(F.col(rank_name) <= k)
                      .drop("_salt", "_r"))
