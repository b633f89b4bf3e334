"""Lasting changes in a book's scores.

A book's scores, in order, are compared n by n: where the next n differ enough from the n before them, that
is an alert, and comparing goes on from the first of the later n. Which alerts count thus depends on the ones
before, but only through the place where comparing goes on. So a book with very many scores is cut into
blocks: each block is searched from each of the n places where the search may enter it, one short pass per
book links the blocks, and each block then gives its own alerts.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StructField, StructType, TimestampType,
)

from bookshelf.operators.ordering import number_rows

SCORES = StructType([
    StructField("book_id", LongType()), StructField("received_at", TimestampType()),
    StructField("requested", BooleanType()), StructField("id", LongType()), StructField("review_score", DoubleType())])
SHIFTS = StructType([
    StructField("book_id", LongType()), StructField("alert", IntegerType()), StructField("changed_at", TimestampType()),
    StructField("average_before", DoubleType()), StructField("average_after", DoubleType())])

ORDER = ["book_id", "received_at", "requested", "id"]
ENTRY = "book_id bigint, block bigint, start bigint, earlier int"


def _changes(scores: DataFrame, n: int, shift: float, block: int) -> DataFrame:
    """Every place of a book from which n scores and the next n differ enough, whether it becomes an alert or not."""
    numbered = number_rows(scores.select(*ORDER, "review_score"), ORDER, name="_row", start=0)
    books = numbered.groupBy("book_id").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_scores")) \
        .where(F.col("_scores") >= 2 * n)
    placed = numbered.join(books, "book_id").withColumn("place", F.col("_row") - F.col("_first")) \
        .withColumn("_own", F.floor(F.col("place") / block))
    # The last places of a block are compared with the first scores of the next one.
    shared = (F.col("_own") > 0) & (F.col("place") % block < 2 * n - 1)
    blocks = F.when(shared, F.array("_own", F.col("_own") - 1)).otherwise(F.array("_own"))
    ordered = Window.partitionBy("book_id", "block").orderBy("place")
    later = ordered.rowsBetween(n, 2 * n - 1)
    return placed.withColumn("block", F.explode(blocks)).select(
        "book_id", "block", "place", "_own", F.unix_micros(F.lead("received_at", n).over(ordered)).alias("changed_at"),
        F.sum("review_score").over(ordered.rowsBetween(0, n - 1)).alias("before"),
        F.sum("review_score").over(later).alias("after"), F.count("review_score").over(later).alias("_later")) \
        .where((F.col("_own") == F.col("block")) & (F.col("_later") == n)
               & (F.abs(F.col("after") - F.col("before")) >= n * shift)).drop("_own", "_later")


def _alerts(places: list[int], start: int, n: int) -> list[int]:
    """Which of the sorted places become alerts if comparing starts at ``start``."""
    found, i = [], bisect_left(places, start)
    while i < len(places):
        found.append(i)
        i = bisect_left(places, places[i] + n, i)
    return found


def score_shifts(scores: DataFrame, n: int = 20, shift: float = 1.0, block: int = 50_000) -> DataFrame:
    """Alerts of each book, numbered from 1, with the mean of the n scores before and after each change.

    ``scores`` has the columns of ``SCORES``, none of them null, and a book's scores are taken by time, those
    that weren't requested first, then by id. The n scores must differ by at least ``shift`` on average. Books
    with fewer than 2n scores have no alerts.
    """
    if block < 2 * n:
        raise ValueError("a block must hold at least 2n scores")
    changes = _changes(scores, n, shift, block).checkpoint()

    def ways(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        places, first = sorted(rows["place"]), key[1] * block
        found = [_alerts(places, first + offset, n) for offset in range(n)]
        return pd.DataFrame({"book_id": [key[0]], "block": [key[1]], "alerts": [[len(f) for f in found]],
                             "ends": [[places[f[-1]] + n if f else 0 for f in found]]})

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        start, earlier, entries = 0, 0, []
        for row in rows.sort_values("block").itertuples():
            start = max(start, row.block * block)
            entries.append((row.book_id, row.block, start, earlier))
            offset = start - row.block * block
            start, earlier = max(start, row.ends[offset]), earlier + row.alerts[offset]
        return pd.DataFrame(entries, columns=["book_id", "block", "start", "earlier"])

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        chosen = rows.iloc[_alerts(rows["place"].tolist(), rows["start"].iloc[0], n)]
        return pd.DataFrame({
            "book_id": chosen["book_id"], "alert": chosen["earlier"] + range(1, len(chosen) + 1),
            "changed_at": chosen["changed_at"], "average_before": chosen["before"] / n, "average_after": chosen["after"] / n})

    entries = changes.groupBy("book_id", "block") \
        .applyInPandas(ways, "book_id bigint, block bigint, alerts array<int>, ends array<bigint>") \
        .groupBy("book_id").applyInPandas(link, ENTRY)
    found = changes.join(entries, ["book_id", "block"]).groupBy("book_id", "block").applyInPandas(
        choose, "book_id bigint, alert int, changed_at bigint, average_before double, average_after double")
    return found.withColumn("changed_at", F.timestamp_micros("changed_at"))
