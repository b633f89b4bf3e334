"""One function per report or job output, each taking ``(spark, base)``.

``base`` is the folder holding the catalogue tables (``books.parquet``,
``reviews.parquet`` and the request log). Every function scans the whole tables
it needs with their declared schemas and returns a lazy DataFrame; parameters
take the defaults documented on each operator and can be passed by keyword.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookshelf import schemas, streaming
from bookshelf.operators import authors, changes, completion, listing, models, quality, replay, requests, \
    reviews, search
from bookshelf.plans import jobs
from bookshelf.session import new_work_dir
from bookshelf.sources import Tables, archive_requests

# Default instant for the "as of" reports: the start of 2025, UTC.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
DEFAULT_BOOK_ID = 7
# Stands for the author of the lowest-numbered book that has one; None is a name that no book has.
FIRST_AUTHOR = object()

# Listings and answers are published as JSON lines.
LISTING = "book_id bigint, title string, author string, summary string, genre string, average_score double"
REVIEW_LISTING = "book_id bigint, book_title string, review_text string"
AUTHOR_ANSWERS = "name string, known_work string, summary string, status string"
AUTHOR_PAGES = ("norm_author string, author string, known_work string, summary string, books array<struct<"
                "book_id:bigint,title:string,genre:string,average_score:double>>, review_count bigint, "
                "average_score double")
JSON_OUTPUTS = (LISTING, REVIEW_LISTING, AUTHOR_ANSWERS, AUTHOR_PAGES)
MERGED_BOOKS = ("book_id bigint, title string, author string, summary string, genre string, merged_count bigint, "
                "review_count bigint, average_score double")


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _written(spark: SparkSession, base: str, job, output: str, schema, **options) -> DataFrame:
    """Run a maintenance job in a new work folder and read one of the tables that it wrote."""
    path = job(spark, base, new_work_dir(spark, job.__name__), **options)[output]
    reader = spark.read.schema(schema)
    return reader.json(path) if schema in JSON_OUTPUTS else reader.parquet(path)


def _log(t: Tables):
    return t["books"], t["book_requests"], t["patch_requests"], t["delete_requests"]


# Catalogue listings and review statistics.

def books_with_scores(spark, base) -> DataFrame:
    """Write the catalogue listing as JSON lines and return it."""
    return _written(spark, base, jobs.publish_listings, "books_listing", LISTING, listings=["books"])


def book_by_id(spark, base, book_id: int = DEFAULT_BOOK_ID) -> DataFrame:
    t = _t(spark, base)
    return listing.book_by_id(t["books"], t["reviews"], book_id)


def reviews_with_titles(spark, base) -> DataFrame:
    """Write the review listing as JSON lines and return it."""
    return _written(spark, base, jobs.publish_listings, "reviews_listing", REVIEW_LISTING, listings=["reviews"])


def reviews_for_book(spark, base, book_id: int = DEFAULT_BOOK_ID) -> DataFrame:
    t = _t(spark, base)
    return listing.reviews_for_book(t["reviews"], t["books"], book_id)


def top_books(spark, base, k: int = 5) -> DataFrame:
    t = _t(spark, base)
    return listing.top_books(t["books"], t["reviews"], k)


def top_books_by_genre(spark, base, k: int = 5) -> DataFrame:
    t = _t(spark, base)
    return listing.top_books_by_genre(t["books"], t["reviews"], k)


def top_books_min_reviews(spark, base, k: int = 5, min_reviews: int = 20) -> DataFrame:
    t = _t(spark, base)
    return listing.top_books_min_reviews(t["books"], t["reviews"], k, min_reviews)


def unreviewed_books(spark, base) -> DataFrame:
    t = _t(spark, base)
    return listing.unreviewed_books(t["books"], t["reviews"])


def orphan_reviews(spark, base) -> DataFrame:
    t = _t(spark, base)
    return listing.orphan_reviews(t["reviews"], t["books"])


def review_stats_per_book(spark, base) -> DataFrame:
    t = _t(spark, base)
    return listing.review_stats_per_book(t["reviews"], t["books"])


def author_score_summary(spark, base) -> DataFrame:
    t = _t(spark, base)
    return listing.author_score_summary(t["books"], t["reviews"])


def genre_score_summary(spark, base) -> DataFrame:
    t = _t(spark, base)
    return listing.genre_score_summary(t["books"], t["reviews"])


def score_histogram_by_genre(spark, base) -> DataFrame:
    t = _t(spark, base)
    return listing.score_histogram_by_genre(t["books"], t["reviews"])


def reviews_of_removed_books(spark, base) -> DataFrame:
    t = _t(spark, base)
    return listing.reviews_of_removed_books(t["books"], t["reviews"], t["delete_requests"])


# Request validation and request statistics.

def book_request_validation(spark, base) -> DataFrame:
    return requests.book_request_validation(_t(spark, base)["book_requests"])


def normalized_books(spark, base) -> DataFrame:
    return requests.normalized_books(_t(spark, base)["book_requests"])


def review_request_validation(spark, base) -> DataFrame:
    return requests.review_request_validation(_t(spark, base)["review_requests"])


def patch_request_validation(spark, base) -> DataFrame:
    t = _t(spark, base)
    return requests.patch_request_validation(t["patch_requests"], t["books"])


def delete_request_status(spark, base) -> DataFrame:
    t = _t(spark, base)
    return requests.delete_request_status(t["delete_requests"], t["books"]).select("seq", "book_id", "status")


def _four_kinds(t: Tables):
    return t["book_requests"], t["review_requests"], t["patch_requests"], t["delete_requests"], t["books"]


def request_status_counts(spark, base) -> DataFrame:
    return requests.request_status_counts(*_four_kinds(_t(spark, base)))


def rejected_requests(spark, base) -> DataFrame:
    return requests.rejected_requests(*_four_kinds(_t(spark, base)))


def request_audit_archive(spark, base) -> DataFrame:
    """Archive every raw request body once and return the archive."""
    t, path = _t(spark, base), new_work_dir(spark, "audit-archive")
    raw = requests.request_audit_archive(t["book_requests"], t["review_requests"], t["patch_requests"])
    archive_requests(spark, raw, path)
    return spark.read.schema(raw.schema).parquet(path)


def redelivered_requests(spark, base) -> DataFrame:
    t = _t(spark, base)
    return requests.redelivered_requests({
        "book": t["book_requests"], "review": t["review_requests"], "patch": t["patch_requests"],
        "delete": t["delete_requests"], "author": t["author_lookups"]})


def daily_review_activity(spark, base) -> DataFrame:
    return requests.daily_review_activity(_t(spark, base)["review_requests"])


def book_request_activity(spark, base) -> DataFrame:
    t = _t(spark, base)
    return requests.book_request_activity(t["books"], t["review_requests"], t["patch_requests"],
                                          t["delete_requests"])


def trending_books(spark, base, k: int = 20, at: datetime | None = None) -> DataFrame:
    return requests.trending_books(_t(spark, base)["review_requests"], k, at)


def book_score_rolling_week(spark, base) -> DataFrame:
    return requests.book_score_rolling_week(_t(spark, base)["review_requests"])


def scores_as_of(spark, base, at: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return requests.scores_as_of(t["reviews"], t["review_requests"], at)


# Catalogue changes.

def assigned_book_ids(spark, base) -> DataFrame:
    t = _t(spark, base)
    return changes.assigned_book_ids(t["books"], t["book_requests"]).select("seq", "received_at", "book_id")


def book_insert_job(spark, base) -> DataFrame:
    """Archive and judge add-a-book requests, write the new catalogue and return it."""
    return _written(spark, base, jobs.insert_books, "books", schemas.BOOKS)


def review_insert_job(spark, base) -> DataFrame:
    """Archive and judge add-a-review requests, write those accepted and return all reviews."""
    outputs = jobs.insert_reviews(spark, base, new_work_dir(spark, "insert-reviews"))
    return jobs.reviews_table(spark, base, outputs)


def book_patch_job(spark, base) -> DataFrame:
    """Archive and judge change-a-book requests, write the changed catalogue and return it."""
    return _written(spark, base, jobs.patch_books, "books", schemas.BOOKS)


def book_delete_job(spark, base) -> DataFrame:
    """Judge removal requests, write the catalogue without the removed books and return it."""
    return _written(spark, base, jobs.delete_books, "books", schemas.BOOKS)


# Replay of the interleaved change log.

def catalogue_log_replay(spark, base) -> DataFrame:
    """Replay the change log, write its outcomes and the catalogue, and return the catalogue."""
    return _written(spark, base, jobs.replay_catalogue, "books", schemas.BOOKS)


def replay_request_outcomes(spark, base) -> DataFrame:
    return replay.replay_request_outcomes(*_log(_t(spark, base)))


def book_versions(spark, base) -> DataFrame:
    return replay.book_versions(*_log(_t(spark, base)))


def books_as_of(spark, base, at: datetime = DEFAULT_AS_OF) -> DataFrame:
    return replay.books_as_of(*_log(_t(spark, base)), at=at)


def books_change_feed(spark, base) -> DataFrame:
    t = _t(spark, base)
    return replay.books_change_feed(t["books"], replay.catalogue_log_replay(*_log(t)))


def scores_after_replay(spark, base) -> DataFrame:
    """Make the daily run and return the catalogue listing that it publishes."""
    return _written(spark, base, jobs.daily_run, "listing", LISTING)


# Author enrichment.

def author_fetch_list(spark, base) -> DataFrame:
    return authors.author_fetch_list(_t(spark, base)["author_lookups"])


def known_work_extraction(spark, base) -> DataFrame:
    return authors.known_work_extraction(_t(spark, base)["work_responses"])


def author_summary_extraction(spark, base) -> DataFrame:
    return authors.author_summary_extraction(_t(spark, base)["summary_responses"])


def author_info(spark, base) -> DataFrame:
    """Write author answers as JSON lines and return them."""
    return _written(spark, base, jobs.answer_authors, "answers", AUTHOR_ANSWERS)


def authors_to_fetch(spark, base) -> DataFrame:
    t = _t(spark, base)
    return authors.authors_to_fetch(t["author_lookups"], t["books"], t["work_responses"], t["summary_responses"])


def books_with_author_info(spark, base) -> DataFrame:
    t = _t(spark, base)
    return authors.books_with_author_info(t["books"], t["work_responses"], t["summary_responses"])


def author_lookup_outcomes_daily(spark, base) -> DataFrame:
    t = _t(spark, base)
    return authors.author_lookup_outcomes_daily(t["author_lookups"], t["work_responses"], t["summary_responses"])


def top_requested_authors(spark, base, k: int = 10) -> DataFrame:
    return authors.top_requested_authors(_t(spark, base)["author_lookups"], k)


def known_works_not_in_catalogue(spark, base) -> DataFrame:
    t = _t(spark, base)
    return authors.known_works_not_in_catalogue(t["books"], t["work_responses"])


# Data quality.

def duplicate_books(spark, base) -> DataFrame:
    return quality.duplicate_books(_t(spark, base)["books"])


def duplicate_book_clusters(spark, base) -> DataFrame:
    return quality.duplicate_book_clusters(_t(spark, base)["books"])


def duplicate_add_requests(spark, base) -> DataFrame:
    t = _t(spark, base)
    return quality.duplicate_add_requests(t["books"], t["book_requests"])


def repeated_reviews(spark, base) -> DataFrame:
    return quality.repeated_reviews(_t(spark, base)["reviews"])


def incomplete_books(spark, base) -> DataFrame:
    return quality.incomplete_books(_t(spark, base)["books"])


def author_name_variants(spark, base) -> DataFrame:
    t = _t(spark, base)
    return quality.author_name_variants(t["author_lookups"], t["books"])


def out_of_range_scores(spark, base, low: float = 1.0, high: float = 5.0) -> DataFrame:
    return quality.out_of_range_scores(_t(spark, base)["reviews"], low, high)


def genre_variants(spark, base) -> DataFrame:
    return quality.genre_variants(_t(spark, base)["books"])


def books_by_author(spark, base, name: str | None = FIRST_AUTHOR) -> DataFrame:
    """Books by ``name``, by default the author of the lowest-numbered book that has one."""
    t = _t(spark, base)
    name = quality.first_author(t["books"]) if name is FIRST_AUTHOR else name
    return quality.books_by_author(t["books"], t["reviews"], name)


def review_listing_by_author(spark, base, name: str | None = FIRST_AUTHOR) -> DataFrame:
    """All reviews of the books by ``name``, by default the same author as in ``books_by_author``."""
    t = _t(spark, base)
    name = quality.first_author(t["books"]) if name is FIRST_AUTHOR else name
    return quality.review_listing_by_author(t["reviews"], t["books"], name)


def duplicate_book_merge_job(spark, base) -> DataFrame:
    """Merge books entered twice, move their reviews, and return the books that stay."""
    return _written(spark, base, jobs.merge_duplicate_books, "merged_books", MERGED_BOOKS)


def catalogue_search(spark, base, query: str = "dragon kingdom", k: int = 10) -> DataFrame:
    """Index the words of the catalogue and return the k books that match ``query`` best."""
    index = jobs.index_catalogue(spark, base, new_work_dir(spark, "word-index"))
    return search.search(spark, spark.read.schema(search.WORD_INDEX).parquet(index["words"]),
                         spark.read.schema(search.BOOK_LENGTHS).parquet(index["lengths"]), query, k)


def author_pages(spark, base) -> DataFrame:
    """Write one page per catalogue author as JSON lines and return them."""
    return _written(spark, base, jobs.publish_author_pages, "pages", AUTHOR_PAGES)


SUGGESTIONS = "book_id bigint, rank int, similar_book_id bigint, similarity double"


def similar_books(spark, base, k: int = 5) -> DataFrame:
    """Compare the summaries of all books and return the k most similar ones for each."""
    return _written(spark, base, jobs.suggest_similar_books, "suggestions", SUGGESTIONS, k=k)


def title_completion(spark, base, k: int = 5) -> DataFrame:
    """Write the completion table of all titles and return it."""
    return _written(spark, base, jobs.index_titles, "completions", completion.COMPLETIONS, k=k)


def author_answers_at_lookup(spark, base) -> DataFrame:
    t = _t(spark, base)
    return authors.author_answers_at_lookup(t["author_lookups"], t["work_responses"], t["summary_responses"])


# Reviews by the time they came in.

def _dated_reviews(t: Tables) -> DataFrame:
    return reviews.dated_reviews(t["review_receipts"], t["review_requests"])


def score_report(spark, base) -> DataFrame:
    t = _t(spark, base)
    return reviews.score_report(t["books"], _dated_reviews(t))


def review_bursts(spark, base, gap_seconds: int = 3_600, n: int = 5) -> DataFrame:
    return reviews.review_bursts(_dated_reviews(_t(spark, base)), gap_seconds, n)


def catalogue_gap_fill_job(spark, base) -> DataFrame:
    """Write the catalogue extended by its authors' missing works and return it."""
    return _written(spark, base, jobs.fill_catalogue_gaps, "books", schemas.BOOKS)


# Estimates, samples and models.


def review_score_model(spark, base) -> DataFrame:
    return models.review_score_model(_t(spark, base)["reviews"])


def genre_classifier(spark, base) -> DataFrame:
    return models.genre_classifier(_t(spark, base)["books"])


def summary_topics(spark, base, k: int = 14, seed: int = 17) -> DataFrame:
    """Write topics with their typical words, and return the topic of every book with a summary."""
    return _written(spark, base, jobs.shelve_by_topic, "topics", "book_id bigint, topic int", k=k, seed=seed)


# Streaming jobs, run over everything present and then stopped. Each call works in
# a new folder under the session's checkpoint folder.

def _stream_run(spark, base, label: str) -> streaming.StreamRun:
    return streaming.StreamRun(spark, base, new_work_dir(spark, label))


def request_log_dedup_stream(spark, base) -> DataFrame:
    return streaming.request_log_dedup(_stream_run(spark, base, "request-log"))


def review_stream_ingest(spark, base) -> DataFrame:
    return streaming.review_ingest(_stream_run(spark, base, "review-ingest"))


def live_book_scores(spark, base) -> DataFrame:
    return streaming.live_scores(_stream_run(spark, base, "live-scores"))


def patch_stream_upsert(spark, base) -> DataFrame:
    return streaming.patch_upsert(_stream_run(spark, base, "patch-upsert"))


def request_status_stream(spark, base) -> DataFrame:
    return streaming.hourly_status_counts(_stream_run(spark, base, "hourly-status"))


def author_enrichment_stream(spark, base) -> DataFrame:
    return streaming.author_enrichment(_stream_run(spark, base, "author-enrichment"))


def catalogue_log_stream(spark, base) -> DataFrame:
    return streaming.catalogue_log(_stream_run(spark, base, "catalogue-log"))


def score_shift_alerts(spark, base, n: int = 20, shift: float = 1.0) -> DataFrame:
    return streaming.score_shift_alerts(_stream_run(spark, base, "score-shifts"), n, shift)


def monthly_genre_activity(spark, base) -> DataFrame:
    t = _t(spark, base)
    return requests.monthly_genre_activity(t["review_requests"], t["books"])
