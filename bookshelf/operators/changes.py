"""Catalogue maintenance: inserts under new ids, column-wise patches and removals.

Each operator returns the new table as a DataFrame and never touches its inputs;
the jobs in ``bookshelf.plans.jobs`` write the result to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookshelf.operators.listing import BOOK_COLUMNS
from bookshelf.operators.ordering import number_rows
from bookshelf.operators.requests import (
    OK, accepted_reviews, decoded_book_requests, distinct_requests, validated_patches,
)
from bookshelf.schemas import BOOK_TEXT_COLUMNS


def largest_book_id(books: DataFrame) -> int:
    """The largest stored id, 0 for an empty catalogue (a one-value aggregate)."""
    value = books.agg(F.max("book_id")).first()[0]
    return int(value) if value is not None else 0


def with_new_ids(accepted: DataFrame, start: int) -> DataFrame:
    """Accepted add-a-book requests with their ``book_id``; only the order key is sorted and stored."""
    ids = number_rows(accepted.select("received_at", "seq"), ["received_at", "seq"], name="book_id", start=start)
    return accepted.join(ids, ["received_at", "seq"])


def assigned_book_ids(books: DataFrame, book_requests: DataFrame) -> DataFrame:
    """Accepted add-a-book requests with the id each receives.

    Ids are consecutive from one above the largest stored id, in order of
    receipt time and then seq.
    """
    accepted = decoded_book_requests(book_requests).where(F.col("status") == OK)
    return with_new_ids(accepted, largest_book_id(books) + 1)


def book_insert_job(books: DataFrame, book_requests: DataFrame) -> DataFrame:
    """The stored catalogue plus one new row per accepted add-a-book request."""
    added = assigned_book_ids(books, book_requests).select(*BOOK_COLUMNS)
    return books.select(*BOOK_COLUMNS).unionByName(added)


def review_insert_job(reviews: DataFrame, review_requests: DataFrame) -> DataFrame:
    """The stored reviews plus one row per distinct accepted add-a-review request."""
    added = accepted_reviews(review_requests).select("book_id", "review_text", "review_score")
    return reviews.select("book_id", "review_text", "review_score").unionByName(added)


def latest_column_values(patches: DataFrame) -> DataFrame:
    """Per book, for each text column, the value of the latest patch naming it.

    ``patches`` carries ``c_set`` and ``c`` per column plus ``received_at`` and
    ``seq``. The value is wrapped in a struct, so a patch that sets null is told
    apart from no patch at all; the aggregate is partial, so a heavily patched
    book is folded before the shuffle.
    """
    order = F.struct("received_at", "seq")
    aggs = [F.max_by(F.struct(F.col(c).alias("v")), F.when(F.col(f"{c}_set"), order)).alias(f"_{c}")
            for c in BOOK_TEXT_COLUMNS]
    return patches.groupBy("book_id").agg(*aggs)


def apply_column_values(books: DataFrame, latest: DataFrame) -> DataFrame:
    """Books with each column replaced where ``latest`` holds a value for it."""
    joined = books.select(*BOOK_COLUMNS).join(latest, "book_id", "left")
    return joined.select("book_id", *[
        F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.v")).otherwise(F.col(c)).alias(c)
        for c in BOOK_TEXT_COLUMNS])


def book_patch_job(books: DataFrame, patch_requests: DataFrame) -> DataFrame:
    """Stored books with every accepted patch applied column by column, latest receipt winning."""
    accepted = validated_patches(patch_requests, books).where(F.col("status") == OK)
    return apply_column_values(books, latest_column_values(accepted))


def book_delete_job(books: DataFrame, delete_requests: DataFrame) -> DataFrame:
    """Stored books that no removal request names; reviews are not touched."""
    named = distinct_requests(delete_requests).select("book_id")
    return books.select(*BOOK_COLUMNS).join(named, "book_id", "left_anti")


# Reference SQL (DuckDB dialect) for the removal job.

BOOK_DELETE_JOB_SQL = """
SELECT book_id, title, author, summary, genre FROM books
WHERE book_id NOT IN (SELECT book_id FROM delete_requests)
"""
