"""As-of joins: for each row, the latest time in another table that is not after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def latest_before(rows: DataFrame, times: DataFrame, key: str, at: str, time: str, span_days: int = 30) -> DataFrame:
    """``rows`` with ``time``: the largest one in ``times`` for the same ``key`` that is at or before ``at``.

    It is null where there is none, and for a null key. Both tables are cut into spans of
    ``span_days``, so a key with a large share of all rows is spread over many tasks. A span needs to
    know only the last time of the spans before it.
    """
    def span(column: str):
        return F.floor(F.unix_micros(column) / (span_days * 86_400 * MICROS)).alias("_span")

    known = times.where(F.col(key).isNotNull()).select(key, F.col(time).alias("_at"), span(time), F.col(time).alias("_time"))
    asked = rows.where(F.col(key).isNotNull()).select(key, F.col(at).alias("_at"), span(at), F.struct(*rows.columns).alias("_row"))
    events = known.unionByName(asked, allowMissingColumns=True)
    # Rows of one moment count for each other, whatever their order.
    so_far = Window.partitionBy(key, "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(key, "_span").agg(F.max("_time").alias("_last")) \
        .select(key, "_span", F.max("_last").over(earlier).alias("_before"))
    found = events.withColumn("_time", F.max("_time").over(so_far)).where(F.col("_row").isNotNull()) \
        .join(carried, [key, "_span"]).select("_row.*", F.coalesce("_time", "_before").alias(time))
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
