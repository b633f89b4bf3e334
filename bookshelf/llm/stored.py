"""Intermediate tables that are written once, and joins that leave most of a large table in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookshelf.session import new_work_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared work folder and read again.

    Spark then joins it by its real size: it is sent to the other side while it is below
    ``spark.sql.autoBroadcastJoinThreshold``, and both sides are shuffled beyond that.
    """
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def free_shuffles(table: DataFrame) -> DataFrame:
    """``table``, after asking Spark to delete the shuffle files that no table in use needs.

    Spark deletes them once the driver's memory has been collected, which it may not do by itself for
    half an hour. Jobs of many large steps call this between them, after storing what they go on with.
    A small query comes first, as Spark holds on to the plan of the last one, with its shuffles.
    """
    table.isEmpty()
    table.sparkSession.sparkContext._jvm.System.gc()
    return table


PARTS = 1 << 20  # a list of them is small enough for every executor


def rows_with_keys(table: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` whose ``key`` may be in ``keys``, and those whose key certainly isn't.

    Keys are told apart by hash, in so many parts that a few keys leave most of them empty. So rows
    are sorted out where they are, and only the first result need be moved to meet ``keys``.
    Rows with a null key are in the second.
    """
    part = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(PARTS))).alias("_part")
    used = F.broadcast(keys.select(part).distinct())
    marked = table.withColumn("_part", part)
    return marked.join(used, "_part", "left_semi").drop("_part"), marked.join(used, "_part", "left_anti").drop("_part")
