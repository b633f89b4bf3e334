"""Completion of typed titles from a stored table of beginnings.

Only beginnings at which the suggestions change are stored: typing on within one word mostly changes
nothing. Titles are compared in their normal form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookshelf.functions.text import normal_form, normal_form_of
from bookshelf.operators.listing import books_with_scores

COMPLETIONS = "beginning string, rank int, book_id bigint, title string, average_score double"


def title_completions(books: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """The k best-rated books for every beginning of a title where they differ from those one character before."""
    titles = books_with_scores(books, reviews).select(
        "book_id", "title", "average_score", normal_form(F.col("title")).alias("_norm")).where(F.col("_norm") != "")
    beginnings = titles.select("book_id", "average_score", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("_norm")), lambda n: F.substring(F.col("_norm"), F.lit(1), n))).alias("beginning"))
    # Spark keeps k rows of each beginning before it shuffles them, so one that many titles share stays small.
    best = Window.partitionBy("beginning").orderBy(F.desc_nulls_last("average_score"), "book_id")
    ranked = beginnings.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    lists = ranked.groupBy("beginning").agg(F.array_sort(F.collect_list(F.struct("rank", "book_id"))).alias("found"))
    shorter = lists.select(F.col("beginning").alias("_before"), F.col("found").alias("_found"))
    before = F.substring(F.col("beginning"), F.lit(1), F.length("beginning") - 1)
    listed = lists.join(shorter, before == F.col("_before"), "left").where(~F.col("found").eqNullSafe(F.col("_found"))) \
        .select("beginning", F.inline("found"))
    return listed.join(titles.drop("_norm"), "book_id").select("beginning", "rank", "book_id", "title", "average_score")


def complete_title(completions: DataFrame, typed: str) -> DataFrame:
    """The books suggested for a typed text, from a stored table of ``title_completions``.

    Case, accents' form and runs of white space don't matter; one space at the end does.
    """
    text = (normal_form_of(typed) or "") + (" " if typed and typed[-1:].isspace() and typed.strip() else "")
    possible = completions.where(F.col("beginning").isin([text[:n] for n in range(1, len(text) + 1)]))
    longest = possible.agg(F.max(F.length("beginning"))).first()[0]
    # No title goes on as typed if the suggestions at the last change don't.
    return possible.where((F.length("beginning") == F.lit(longest)) & normal_form(F.col("title")).startswith(text)) \
        .select("rank", "book_id", "title", "average_score")
