"""Validation of logged requests and the per-day request statistics built on it.

Each request table may deliver a request twice; every operator here counts one
row per distinct ``seq``. Bodies are decoded once, strictly (see
``bookshelf.functions.jsonbody``), and the status rules are Spark expressions
over the decoded facts: the first rule that applies wins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookshelf.functions.jsonbody import object_fields
from bookshelf.functions.text import genre_key, utc_day
from bookshelf.operators.ordering import top_k
from bookshelf.schemas import BOOK_TEXT_COLUMNS

OK = "ok"
TEXT_KINDS = ("string", "null")
REVIEW_FIELDS = ("book_id", "review_text", "review_score")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies are identical, so any copy stands for all."""
    return requests.dropDuplicates(["seq"])


def _first(*rules: tuple[Column, str]) -> Column:
    expr = None
    for cond, status in rules:
        expr = F.when(cond, status) if expr is None else expr.when(cond, status)
    return expr.otherwise(OK)


def _present(d: Column, name: str) -> Column:
    return d[f"{name}_kind"].isNotNull()


def _not_text(d: Column, name: str) -> Column:
    return _present(d, name) & ~d[f"{name}_kind"].isin(*TEXT_KINDS)


def decoded_book_requests(book_requests: DataFrame) -> DataFrame:
    """Distinct add-a-book requests with status and the four normalised fields.

    title and author are taken as sent (null kept); an absent summary or genre
    becomes the empty string while an explicit null stays null.
    """
    d = F.col("_d")
    decoded = distinct_requests(book_requests).withColumn("_d", object_fields(F.col("body"), BOOK_TEXT_COLUMNS))
    status = _first(
        (~d["valid"], "malformed"),
        (~_present(d, "title") | ~_present(d, "author"), "missing_field"),
        (_not_text(d, "title") | _not_text(d, "author") | _not_text(d, "summary") | _not_text(d, "genre"),
         "bad_value"),
    )
    return decoded.select(
        "seq", "received_at", "body", status.alias("status"),
        d["title_text"].alias("title"), d["author_text"].alias("author"),
        F.when(_present(d, "summary"), d["summary_text"]).otherwise(F.lit("")).alias("summary"),
        F.when(_present(d, "genre"), d["genre_text"]).otherwise(F.lit("")).alias("genre"),
    )


def book_request_validation(book_requests: DataFrame) -> DataFrame:
    """Status of every distinct add-a-book request."""
    return decoded_book_requests(book_requests).select("seq", "received_at", "status")


def normalized_books(book_requests: DataFrame) -> DataFrame:
    """The four catalogue fields of every accepted add-a-book request."""
    return decoded_book_requests(book_requests).where(F.col("status") == OK) \
        .select("seq", "received_at", "title", "author", "summary", "genre")


def decoded_review_requests(review_requests: DataFrame) -> DataFrame:
    """Distinct add-a-review requests with status and typed values."""
    d = F.col("_d")
    decoded = distinct_requests(review_requests).withColumn("_d", object_fields(
        F.col("body"), REVIEW_FIELDS, numbers=("book_id", "review_score")))

    def nonnull(name):
        return _present(d, name) & (d[f"{name}_kind"] != "null")

    status = _first(
        (~d["valid"], "malformed"),
        (~_present(d, "book_id") | ~_present(d, "review_text") | ~_present(d, "review_score"), "missing_field"),
        ((nonnull("book_id") & d["book_id_long"].isNull())
         | (nonnull("review_score") & d["review_score_double"].isNull())
         | _not_text(d, "review_text"), "bad_value"),
    )
    return decoded.select(
        "seq", "received_at", "body", status.alias("status"),
        d["book_id_long"].alias("book_id"), d["review_text_text"].alias("review_text"),
        d["review_score_double"].alias("review_score"),
    )


def review_request_validation(review_requests: DataFrame) -> DataFrame:
    """Status of every distinct add-a-review request."""
    return decoded_review_requests(review_requests).select("seq", "received_at", "status")


def accepted_reviews(review_requests: DataFrame) -> DataFrame:
    """Accepted add-a-review requests as review rows, with their seq and receipt time."""
    return decoded_review_requests(review_requests).where(F.col("status") == OK) \
        .select("seq", "received_at", "book_id", "review_text", "review_score")


def decoded_patch_requests(patch_requests: DataFrame) -> DataFrame:
    """Distinct change-a-book requests with the status their body alone earns.

    ``content_status`` ignores whether the book exists; for each text column
    ``c`` the row carries ``c_set`` (the key is present) and ``c`` (its value).
    """
    d = F.col("_d")
    decoded = distinct_requests(patch_requests).withColumn("_d", object_fields(F.col("body"), BOOK_TEXT_COLUMNS))
    keys = d["keys"]
    allowed = F.array(*[F.lit(c) for c in BOOK_TEXT_COLUMNS])
    status = _first(
        (~d["valid"], "malformed"),
        (F.size(keys) == 0, "empty_patch"),
        (F.array_contains(keys, "book_id"), "immutable_key"),
        (F.size(F.array_except(keys, allowed)) > 0, "unknown_field"),
        (F.exists(F.array(*[_not_text(d, c) for c in BOOK_TEXT_COLUMNS]), lambda x: x), "bad_value"),
    )
    cols = []
    for c in BOOK_TEXT_COLUMNS:
        cols += [_present(d, c).alias(f"{c}_set"), d[f"{c}_text"].alias(c)]
    return decoded.select("seq", "received_at", "book_id", "body", status.alias("content_status"), *cols)


def patch_status(content_status: Column, book_exists: Column) -> Column:
    """Full patch status: a malformed body first, then a missing book, then the body checks."""
    return F.when(content_status == "malformed", content_status) \
            .when(~book_exists, F.lit("not_found")) \
            .otherwise(content_status)


def validated_patches(patch_requests: DataFrame, books: DataFrame) -> DataFrame:
    """Decoded patches with ``status`` judged against the stored catalogue."""
    marker = books.select("book_id", F.lit(True).alias("_exists"))
    joined = decoded_patch_requests(patch_requests).join(marker, "book_id", "left")
    return joined.withColumn("status", patch_status(F.col("content_status"),
                                                    F.col("_exists").isNotNull())).drop("_exists")


def patch_request_validation(patch_requests: DataFrame, books: DataFrame) -> DataFrame:
    """Status of every distinct change-a-book request against the stored catalogue."""
    return validated_patches(patch_requests, books).select("seq", "received_at", "book_id", "status")


def delete_request_status(delete_requests: DataFrame, books: DataFrame) -> DataFrame:
    """Per distinct removal request: 'ok' when the stored catalogue holds the book."""
    marker = books.select("book_id", F.lit(True).alias("_exists"))
    return distinct_requests(delete_requests).join(marker, "book_id", "left").select(
        "seq", "received_at", "book_id",
        F.when(F.col("_exists").isNotNull(), OK).otherwise("not_found").alias("status"))


def request_statuses(book_requests: DataFrame, review_requests: DataFrame, patch_requests: DataFrame,
                     delete_requests: DataFrame, books: DataFrame) -> DataFrame:
    """Every distinct request of the four change kinds with its validation status and body."""
    adds = decoded_book_requests(book_requests).select(
        F.lit("book").alias("kind"), "seq", "received_at", F.lit(None).cast("bigint").alias("book_id"),
        "status", "body")
    reviews = decoded_review_requests(review_requests).select(
        F.lit("review").alias("kind"), "seq", "received_at", F.lit(None).cast("bigint").alias("book_id"),
        "status", "body")
    patches = validated_patches(patch_requests, books).select(
        F.lit("patch").alias("kind"), "seq", "received_at", "book_id", "status", "body")
    deletes = delete_request_status(delete_requests, books).select(
        F.lit("delete").alias("kind"), "seq", "received_at", "book_id", "status",
        F.lit(None).cast("string").alias("body"))
    return adds.unionByName(reviews).unionByName(patches).unionByName(deletes)


def rejected_requests(book_requests, review_requests, patch_requests, delete_requests, books) -> DataFrame:
    """The quarantine: every rejected request of the four change kinds with its reason."""
    return request_statuses(book_requests, review_requests, patch_requests, delete_requests, books) \
        .where(F.col("status") != OK)


def request_status_counts(book_requests, review_requests, patch_requests, delete_requests, books) -> DataFrame:
    """Per UTC day of receipt, kind and status: the number of distinct requests."""
    statuses = request_statuses(book_requests, review_requests, patch_requests, delete_requests, books)
    return statuses.groupBy(utc_day(F.col("received_at")).alias("day"), "kind", "status") \
        .agg(F.count(F.lit(1)).alias("requests"))


def request_audit_archive(book_requests, review_requests, patch_requests) -> DataFrame:
    """Raw bodies of every distinct add-book, add-review and change-book request."""
    null_id = F.lit(None).cast("bigint").alias("book_id")
    adds = distinct_requests(book_requests).select(F.lit("book").alias("kind"), "seq", "received_at", null_id, "body")
    reviews = distinct_requests(review_requests).select(F.lit("review").alias("kind"), "seq", "received_at",
                                                        null_id, "body")
    patches = distinct_requests(patch_requests).select(F.lit("patch").alias("kind"), "seq", "received_at",
                                                       "book_id", "body")
    return adds.unionByName(reviews).unionByName(patches)


def redelivered_requests(tables: dict[str, DataFrame]) -> DataFrame:
    """Requests delivered more than once, with their copy counts, over all five tables.

    ``tables`` maps a kind ('book', 'review', 'patch', 'delete', 'author') to its table.
    """
    parts = [t.select("seq", F.lit(kind).alias("kind"), "received_at") for kind, t in tables.items()]
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    return log.groupBy("seq", "kind", "received_at").agg(F.count(F.lit(1)).alias("copies")) \
              .where(F.col("copies") >= 2)


def daily_review_activity(review_requests: DataFrame) -> DataFrame:
    """Per UTC day: accepted and rejected review requests and the mean accepted score."""
    decoded = decoded_review_requests(review_requests)
    ok = F.col("status") == OK
    return decoded.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(~ok, 1)).alias("rejected"),
        F.avg(F.when(ok, F.col("review_score"))).alias("average_score"),
    )


def book_request_activity(books, review_requests, patch_requests, delete_requests) -> DataFrame:
    """Per book id named in the log: patches, removals, accepted reviews and the last receipt."""
    patches = distinct_requests(patch_requests).select("book_id", "received_at", F.lit("patch").alias("kind"))
    deletes = distinct_requests(delete_requests).select("book_id", "received_at", F.lit("delete").alias("kind"))
    reviews = accepted_reviews(review_requests).where(F.col("book_id").isNotNull()) \
        .select("book_id", "received_at", F.lit("review").alias("kind"))
    activity = patches.unionByName(deletes).unionByName(reviews).groupBy("book_id").agg(
        F.count(F.when(F.col("kind") == "patch", 1)).alias("patches"),
        F.count(F.when(F.col("kind") == "delete", 1)).alias("removals"),
        F.count(F.when(F.col("kind") == "review", 1)).alias("reviews"),
        F.max("received_at").alias("last_request_at"),
    )
    marker = books.select("book_id", F.lit(True).alias("_in"))
    return activity.join(marker, "book_id", "left").select(
        "book_id", "patches", "removals", "reviews", "last_request_at",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalogue"))


def trending_books(review_requests: DataFrame, k: int = 20, at: datetime | None = None) -> DataFrame:
    """The k book ids whose accepted reviews rose most in the week before ``at``.

    ``at`` defaults to the latest receipt time in the log (a one-value aggregate).
    Window bounds are compared as microseconds since the epoch, so the result
    does not depend on any time zone.
    """
    if at is None:
        end = review_requests.agg(F.max(F.unix_micros("received_at"))).first()[0]
    else:
        end = review_requests.sparkSession.range(1).select(F.unix_micros(F.lit(at))).first()[0]
    if end is None:
        end = 0
    week = 7 * 86_400_000_000
    micros = F.unix_micros("received_at")
    # Compared as timestamps and before anything else, so that the scan skips the rest of the log.
    recent = (F.col("received_at") > F.timestamp_micros(F.lit(end - 2 * week))) \
        & (F.col("received_at") <= F.timestamp_micros(F.lit(end)))
    window = accepted_reviews(review_requests.where(recent)).where(F.col("book_id").isNotNull())
    counts = window.groupBy("book_id").agg(
        F.count(F.when(micros > F.lit(end - week), 1)).alias("recent"),
        F.count(F.when(micros <= F.lit(end - week), 1)).alias("prior"),
    ).where(F.col("recent") >= 1)
    order = [F.desc(F.col("recent") - F.col("prior")), F.desc("recent"), F.asc("book_id")]
    return top_k(counts, order, k).select("rank", "book_id", "recent", "prior")


def book_score_rolling_week(review_requests: DataFrame) -> DataFrame:
    """Per book and day with accepted reviews: counts and mean over that day and the six before.

    Reviews are first folded to one row per (book, day), so the rolling window
    runs over at most one row per calendar day of each book.
    """
    accepted = accepted_reviews(review_requests).where(F.col("book_id").isNotNull())
    daily = accepted.groupBy("book_id", utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("review_score").alias("scored"),
        F.sum("review_score").alias("total"))
    daily = daily.withColumn("_d", F.unix_date("day"))
    week = Window.partitionBy("book_id").orderBy("_d").rangeBetween(-6, 0)
    return daily.select(
        "book_id", "day",
        F.sum("n").over(week).alias("reviews_7d"),
        F.sum("scored").over(week).alias("scored_7d"),
        (F.sum("total").over(week) / F.sum("scored").over(week)).alias("average_score_7d"),
    )


def scores_as_of(reviews: DataFrame, review_requests: DataFrame, at: datetime) -> DataFrame:
    """Per non-null book id: counts and mean over stored reviews plus requests received by ``at``."""
    stored = reviews.select("book_id", "review_score")
    logged = accepted_reviews(review_requests.where(F.col("received_at") <= F.lit(at))) \
        .select("book_id", "review_score")
    combined = stored.unionByName(logged).where(F.col("book_id").isNotNull())
    return combined.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("review_score").alias("scored_count"),
        F.avg("review_score").alias("average_score"),
    )


# Reference SQL (DuckDB dialect) for the request reports that need no body decoding.

DELETE_REQUEST_STATUS_SQL = """
SELECT DISTINCT d.seq, d.book_id,
       CASE WHEN d.book_id IN (SELECT book_id FROM books) THEN 'ok' ELSE 'not_found' END AS status
FROM delete_requests d
"""

REQUEST_AUDIT_ARCHIVE_SQL = """
SELECT DISTINCT 'book' AS kind, seq, received_at, CAST(NULL AS BIGINT) AS book_id, body FROM book_requests
UNION ALL
SELECT DISTINCT 'review', seq, received_at, CAST(NULL AS BIGINT), body FROM review_requests
UNION ALL
SELECT DISTINCT 'patch', seq, received_at, book_id, body FROM patch_requests
"""

REDELIVERED_REQUESTS_SQL = """
WITH log AS (
  SELECT seq, 'book' AS kind, received_at FROM book_requests
  UNION ALL SELECT seq, 'review', received_at FROM review_requests
  UNION ALL SELECT seq, 'patch', received_at FROM patch_requests
  UNION ALL SELECT seq, 'delete', received_at FROM delete_requests
  UNION ALL SELECT seq, 'author', received_at FROM author_lookups
)
SELECT seq, kind, received_at, count(*) AS copies FROM log GROUP BY seq, kind, received_at HAVING count(*) >= 2
"""


def monthly_genre_activity(review_requests: DataFrame, books: DataFrame) -> DataFrame:
    """Per UTC month of receipt and catalogue genre: accepted review requests and their mean score.

    Genre is the reviewed book's genre in the stored catalogue, trimmed and
    lower-cased (blank is the null genre); requests naming no stored book count
    under a null genre with ``catalogued`` false. Reviews are folded per
    (month, book) before the join, so a heavily reviewed book costs one row.
    """
    accepted = accepted_reviews(review_requests)
    month = F.trunc(utc_day(F.col("received_at")), "month").alias("month")
    per_book = accepted.groupBy(month, "book_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("review_score").alias("_scored"),
        F.sum("review_score").alias("_total"))
    genres = books.select("book_id", genre_key(F.col("genre")).alias("genre"), F.lit(True).alias("_known"))
    joined = per_book.join(genres, "book_id", "left")
    return joined.groupBy("month", "genre", F.col("_known").isNotNull().alias("catalogued")).agg(
        F.sum("_n").alias("accepted_reviews"),
        F.try_divide(F.sum("_total"), F.sum("_scored")).alias("average_score"))
