"""Declared schemas of the stored tables and the request log. Nothing is inferred."""

from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

BOOKS = StructType([
    StructField("book_id", LongType(), False),
    StructField("title", StringType()),
    StructField("author", StringType()),
    StructField("summary", StringType()),
    StructField("genre", StringType()),
])

REVIEWS = StructType([
    StructField("book_id", LongType()),
    StructField("review_text", StringType()),
    StructField("review_score", DoubleType()),
])

REVIEW_RECEIPTS = StructType([
    StructField("receipt_id", LongType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("book_id", LongType()),
    StructField("review_score", DoubleType()),
])

BOOK_REQUESTS = StructType([
    StructField("seq", LongType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("body", StringType()),
])

REVIEW_REQUESTS = BOOK_REQUESTS

PATCH_REQUESTS = StructType([
    StructField("seq", LongType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("book_id", LongType(), False),
    StructField("body", StringType()),
])

DELETE_REQUESTS = StructType([
    StructField("seq", LongType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("book_id", LongType(), False),
])

AUTHOR_LOOKUPS = StructType([
    StructField("seq", LongType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("name", StringType()),
])

RESPONSES = StructType([
    StructField("name", StringType(), False),
    StructField("fetched_at", TimestampType(), False),
    StructField("body", StringType(), False),
])

TABLES = {
    "books": BOOKS,
    "reviews": REVIEWS,
    "review_receipts": REVIEW_RECEIPTS,
    "book_requests": BOOK_REQUESTS,
    "review_requests": REVIEW_REQUESTS,
    "patch_requests": PATCH_REQUESTS,
    "delete_requests": DELETE_REQUESTS,
    "author_lookups": AUTHOR_LOOKUPS,
    "work_responses": RESPONSES,
    "summary_responses": RESPONSES,
}

# The four text columns of a book that requests may set.
BOOK_TEXT_COLUMNS = ("title", "author", "summary", "genre")

# Unified request log written by the log-merge jobs.
REQUEST_LOG = StructType([
    StructField("seq", LongType(), False),
    StructField("kind", StringType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("book_id", LongType()),
    StructField("body", StringType()),
    StructField("name", StringType()),
])

QUARANTINE = StructType([
    StructField("kind", StringType(), False),
    StructField("seq", LongType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("book_id", LongType()),
    StructField("status", StringType(), False),
    StructField("body", StringType()),
])

SCORES = StructType([
    StructField("book_id", LongType()),
    StructField("review_count", LongType()),
    StructField("scored_count", LongType()),
    StructField("score_sum", DoubleType()),
])



def batch_field() -> StructField:
    """Partition column naming the micro-batch that wrote a row."""
    return StructField("batch_id", LongType())

# Kind of each request table, as the unified request log and the reports name it.
REQUEST_KINDS = {
    "book": "book_requests",
    "review": "review_requests",
    "patch": "patch_requests",
    "delete": "delete_requests",
    "author": "author_lookups",
}

# Per-book latest value of each text column after folding patches: a struct, so
# "set to null" differs from "never set".
LATEST_COLUMNS = StructType([StructField("book_id", LongType(), False)] + [
    StructField(f"_{c}", StructType([StructField("v", StringType())])) for c in BOOK_TEXT_COLUMNS])

ANSWER_COLUMNS = {
    "work": StructType([StructField("name", StringType()), StructField("fetched_at", TimestampType()),
                        StructField("known_work", StringType()), StructField("status", StringType())]),
    "summary": StructType([StructField("name", StringType()), StructField("fetched_at", TimestampType()),
                           StructField("summary", StringType()), StructField("status", StringType())]),
}

HOURLY_COUNTS = StructType([
    StructField("window_start", TimestampType()),
    StructField("kind", StringType()),
    StructField("status", StringType()),
    StructField("requests", LongType()),
])
