"""Rows of a table met in order, each together with the one after it.

A table in order is cut into ranges of doc_id. The first row of each range is also sent to
the end of the range before it, so every range can be read alone and every text moves once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def map_with_next(docs: DataFrame, function: Callable[[int | None, str, str], tuple], schema: str) -> DataFrame:
    """``function(doc_id, text, next_text)`` of every row, in descending order of doc_id.

    The row after the last is the first again; a single row follows itself. A null text counts
    as empty. Rows without a doc_id come last, and rows that share one stand in the order of a
    hash of their text; equal rows follow each other. ``schema`` names the results as Spark
    writes schemas. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = np.unique(rows.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        found = len(borders) - np.searchsorted(borders, ids.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), len(borders) + 1, found), pa.int32())

    rows = rows.withColumn("_range", range_of("doc_id")).withColumn("_place", F.struct("doc_id", "_tie"))
    # One row for each range, so both the unpartitioned window and the broadcast stay small.
    order, everything = Window.orderBy("_range"), Window.partitionBy(F.lit(0))
    firsts = rows.drop("text").groupBy("_range").agg(F.max("_place").alias("_first")) \
        .withColumn("_before", F.coalesce(F.lag("_range").over(order), F.max("_range").over(everything)))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_before").alias("range"), F.lit(True).alias("guest"))
    dealt = rows.join(F.broadcast(firsts), "_range") \
        .withColumn("_to", F.explode(F.when(F.col("_place").eqNullSafe(F.col("_first")), F.array(own, guest))
                                     .otherwise(F.array(own)))) \
        .select("doc_id", "text", "_tie", "_to.range", "_to.guest").repartition("range") \
        .sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), F.desc("_tie")) \
        .select("range", "guest", "doc_id", "text")
    names = [f.name for f in docs.sparkSession.createDataFrame([], schema).schema]

    def follow(batches):
        last = None
        for batch in batches:
            found = []
            for range_no, is_guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns[:3]),
                                                        (t.as_py() or "" for t in batch.column(3))):
                if last and last[0] == range_no and not last[1]:
                    found.append(function(last[2], last[3], text))
                last = range_no, is_guest, doc_id, text
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in found])

    return dealt.mapInArrow(follow, schema)
