"""Reports on when books were reviewed: stored reviews by their receipts, newer ones by their requests.

Both count once per receipt or request, at the time they came in. Requests count if they are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookshelf.functions.text import genre_key, normal_form, utc_day
from bookshelf.operators.requests import accepted_reviews


def dated_reviews(review_receipts: DataFrame, review_requests: DataFrame) -> DataFrame:
    """(book_id, received_at, review_score) of every review of a named book, in the catalogue or not."""
    columns = ["book_id", "received_at", "review_score"]
    stored = review_receipts.dropDuplicates(["receipt_id"]).select(*columns)
    return stored.unionByName(accepted_reviews(review_requests).select(*columns)).where(F.col("book_id").isNotNull())


LEVELS = ["genre", "author", "month"]


def score_report(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews, reviewed books and mean score by genre, author and month, with all subtotals.

    ``reviews`` comes from ``dated_reviews``; those of books outside the catalogue are left out.
    ``level`` names the columns that a row is grouped by, so that a null in one of them (books without a
    genre or author) is told from a subtotal. Reviews are first added up per book and month, so the
    eight groupings see few rows however often a book is reviewed.
    """
    month = F.trunc(utc_day(F.col("received_at")), "month")
    per_book = reviews.groupBy("book_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("_reviews"), F.count("review_score").alias("_scored"), F.sum("review_score").alias("_sum"))
    author = normal_form(F.col("author"))
    named = books.select("book_id", genre_key(F.col("genre")).alias("genre"), author.alias("author")) \
        .withColumn("author", F.when(F.col("author") != "", F.col("author")))
    level = F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in LEVELS])
    return per_book.join(named, "book_id").cube(*LEVELS).agg(
        level.alias("level"), F.sum("_reviews").alias("reviews"), F.count_distinct("book_id").alias("books"),
        F.try_divide(F.sum("_sum"), F.sum("_scored")).alias("average_score")) \
        .select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *LEVELS,
                "reviews", "books", "average_score")


def _starts(time: str | Column, before: str | Column, gap_seconds: int) -> Column:
    """1 if a review at ``time`` starts a run, when the one before it came at ``before`` (null: none), else 0."""
    return F.coalesce(F.unix_micros(time) - F.unix_micros(before) > gap_seconds * 1_000_000, F.lit(True)).cast("int")


def run_parts(reviews: DataFrame, gap_seconds: int) -> DataFrame:
    """The runs of each book's reviews, cut at full hours, with their first and last time, numbers and sum of scores.

    The reviews of a very popular book are spread over many tasks by the hour, and what is left of
    them has some rows for an hour at most, however many reviews came in.
    """
    hour = Window.partitionBy("book_id", "_hour").orderBy("received_at")
    return reviews.withColumn("_hour", F.floor(F.unix_micros("received_at") / 3_600_000_000)) \
        .withColumn("_starts", _starts("received_at", F.lag("received_at").over(hour), gap_seconds)) \
        .withColumn("_part", F.sum("_starts").over(hour.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("book_id", "_hour", "_part").agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("reviews"),
            F.sum("review_score").alias("sum"), F.count("review_score").alias("scored")).drop("_hour", "_part")


def review_bursts(reviews: DataFrame, gap_seconds: int = 3_600, n: int = 5) -> DataFrame:
    """Runs of at least n reviews of one book, each at most ``gap_seconds`` after the one before it.

    ``reviews`` comes from ``dated_reviews``. ``average_before`` is the mean of all the book's scores from
    before the run. Runs are put together from their parts, which also give the sums before each run.
    """
    book = Window.partitionBy("book_id").orderBy("first")
    earlier, so_far = book.rowsBetween(Window.unboundedPreceding, -1), book.rowsBetween(Window.unboundedPreceding, 0)
    # Most parts are a single review with no other near it. They count for the sums and are then left out.
    alone = (F.col("_starts") == 1) & (_starts(F.lead("first").over(book), "last", gap_seconds) == 1)
    return run_parts(reviews, gap_seconds) \
        .withColumn("_starts", _starts("first", F.lag("last").over(book), gap_seconds)).withColumn("_alone", alone) \
        .withColumn("_before", F.try_divide(F.sum("sum").over(earlier), F.sum("scored").over(earlier))) \
        .withColumn("_run", F.sum("_starts").over(so_far)).where(~F.col("_alone") | (F.col("reviews") >= n)) \
        .groupBy("book_id", "_run").agg(
            F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("reviews").alias("reviews"),
            F.try_divide(F.sum("sum"), F.sum("scored")).alias("average_score"),
            F.min_by("_before", "first").alias("average_before")) \
        .where((F.col("reviews") >= n) & F.col("started_at").isNotNull()).drop("_run")
