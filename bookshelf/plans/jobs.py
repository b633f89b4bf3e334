"""Maintenance runs: archive raw requests, quarantine rejects and write new tables.

Every run reads the catalogue folder ``base`` and writes only under ``out``;
its inputs are never modified. A run is a list of named steps. Each step writes
one output folder, and a folder whose ``_SUCCESS`` marker exists is taken as
done, so a run stopped half way and started again with the same ``out`` skips
the finished steps and redoes the rest. Outputs are pure functions of the
inputs, so redoing a step never applies a request twice; the raw-request
archive is appended to with an anti join on ``seq``, so it never holds a
request twice however often it runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookshelf import schemas
from bookshelf.operators import authors, changes, completion, gaps, listing, quality, replay, requests, search, \
    similar, topics
from bookshelf.session import output_folder, path_exists
from bookshelf.sources import Tables, archive_requests, read_payloads, read_request_lines


class Run:
    """The steps of one maintenance run writing under ``out``."""

    def __init__(self, spark: SparkSession, base: str, out: str):
        self.spark = spark
        self.tables = Tables(spark, base)
        self.out = out.rstrip("/")
        self.outputs: dict[str, str] = {}

    def step(self, name: str, build: Callable[[], DataFrame], fmt: str = "parquet") -> str:
        path, done = output_folder(self.spark, f"{self.out}/{name}")
        if not done:
            writer = build().write.mode("errorifexists")
            if fmt == "json":
                writer = writer.option("ignoreNullFields", "false")
            writer.format(fmt).save(path)
        self.outputs[name] = path
        return path

    def read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.outputs[name])

    def archive(self, raw: DataFrame) -> str:
        path = f"{self.out}/archive"
        archive_requests(self.spark, raw, path)
        self.outputs["archive"] = path
        return path


OUTCOMES = "kind string, seq bigint, received_at timestamp, book_id bigint, outcome string"
QUARANTINE_COLUMNS = ["kind", "seq", "received_at", "book_id", "status", "body"]


def _rejects(statuses: DataFrame) -> DataFrame:
    return statuses.where(F.col("status") != requests.OK).select(*QUARANTINE_COLUMNS)


def _refused(outcomes: DataFrame, raw: DataFrame) -> DataFrame:
    """Requests that a replay refused, each with its reason and its body."""
    bodies = raw.select("kind", "seq", "body").dropDuplicates(["kind", "seq"])
    return outcomes.where(F.col("outcome") != requests.OK).withColumnRenamed("outcome", "status") \
        .join(bodies, ["kind", "seq"], "left").select(*QUARANTINE_COLUMNS)


def _raw(kind: str, df: DataFrame) -> DataFrame:
    book_id = F.col("book_id") if "book_id" in df.columns else F.lit(None).cast("bigint")
    return df.select(F.lit(kind).alias("kind"), "seq", "received_at", book_id.alias("book_id"), "body")


def insert_books(spark: SparkSession, base: str, out: str, payloads: str | None = None) -> dict[str, str]:
    """Archive add-a-book bodies, quarantine rejects, write the catalogue with the new books.

    The requests come from the catalogue folder, or from JSON Lines under ``payloads``.
    """
    run = Run(spark, base, out)
    t = run.tables
    sent = read_payloads(spark, payloads, schemas.BOOK_REQUESTS) if payloads else t["book_requests"]
    run.archive(_raw("book", sent))
    run.step("quarantine", lambda: _rejects(requests.decoded_book_requests(sent).select(
        F.lit("book").alias("kind"), "seq", "received_at", F.lit(None).cast("bigint").alias("book_id"),
        "status", "body")))
    run.step("assigned_ids", lambda: changes.assigned_book_ids(t["books"], sent)
             .select("seq", "received_at", "book_id"))
    ids = run.read("assigned_ids", "seq bigint, received_at timestamp, book_id bigint")
    added = requests.normalized_books(sent).join(ids, ["seq", "received_at"])
    run.step("books", lambda: t["books"].select(*listing.BOOK_COLUMNS).unionByName(
        added.select(*listing.BOOK_COLUMNS)))
    return run.outputs


def insert_reviews(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Archive add-a-review bodies, quarantine rejects and write the accepted reviews.

    Stored review files are not rewritten: the accepted requests form their own
    folder (with ``seq``), and the full table is the stored reviews plus it.
    """
    run = Run(spark, base, out)
    t = run.tables
    run.archive(_raw("review", t["review_requests"]))
    decoded = requests.decoded_review_requests(t["review_requests"])
    run.step("quarantine", lambda: _rejects(decoded.select(
        F.lit("review").alias("kind"), "seq", "received_at", F.lit(None).cast("bigint").alias("book_id"),
        "status", "body")))
    run.step("reviews_added", lambda: decoded.where(F.col("status") == requests.OK)
             .select("seq", *schemas.REVIEWS.fieldNames()))
    return run.outputs


def reviews_table(spark: SparkSession, base: str, outputs: dict[str, str]) -> DataFrame:
    """Stored reviews plus the reviews a run of ``insert_reviews`` accepted."""
    added = spark.read.schema("seq bigint, book_id bigint, review_text string, review_score double") \
                 .parquet(outputs["reviews_added"])
    return Tables(spark, base)["reviews"].unionByName(added.drop("seq"))


def patch_books(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Archive change-a-book bodies, quarantine rejects, write the patched catalogue."""
    run = Run(spark, base, out)
    t = run.tables
    run.archive(_raw("patch", t["patch_requests"]))
    validated = requests.validated_patches(t["patch_requests"], t["books"])
    run.step("quarantine", lambda: _rejects(validated.select(F.lit("patch").alias("kind"), "seq", "received_at",
                                                             "book_id", "status", "body")))
    run.step("books", lambda: changes.book_patch_job(t["books"], t["patch_requests"]))
    return run.outputs


def delete_books(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Report each removal request's status and write the catalogue without the removed books."""
    run = Run(spark, base, out)
    t = run.tables
    run.step("statuses", lambda: requests.delete_request_status(t["delete_requests"], t["books"]))
    run.step("books", lambda: changes.book_delete_job(t["books"], t["delete_requests"]))
    return run.outputs


def replay_catalogue(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Replay the change log: write each request's outcome and the final catalogue.

    Raw bodies are archived, and requests that the replay refuses are quarantined.
    """
    run = Run(spark, base, out)
    t = run.tables
    raw = _raw("book", t["book_requests"]).unionByName(_raw("patch", t["patch_requests"]))
    run.archive(raw)
    log = replay.ChangeLog(t["books"], t["book_requests"], t["patch_requests"], t["delete_requests"])
    run.step("outcomes", log.outcomes)
    outcomes = run.read("outcomes", OUTCOMES)
    run.step("quarantine", lambda: _refused(outcomes, raw))
    run.step("books", log.final_books)
    return run.outputs


def daily_run(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """The daily run: replay the change log, add accepted reviews, publish the listing.

    Writes the new catalogue, the new reviews, the quarantine of every request that
    was refused at its turn and the catalogue listing with scores as JSON lines.
    """
    run = Run(spark, base, out)
    t = run.tables
    raw = requests.request_audit_archive(t["book_requests"], t["review_requests"], t["patch_requests"])
    run.archive(raw)
    log = replay.ChangeLog(t["books"], t["book_requests"], t["patch_requests"], t["delete_requests"])
    run.step("outcomes", log.outcomes)
    outcomes = run.read("outcomes", OUTCOMES)
    decoded = requests.decoded_review_requests(t["review_requests"])
    run.step("quarantine", lambda: _refused(outcomes, raw).unionByName(_rejects(decoded.select(
        F.lit("review").alias("kind"), "seq", "received_at", F.lit(None).cast("bigint").alias("book_id"),
        "status", "body"))))
    run.step("books", log.final_books)
    run.step("reviews_added", lambda: decoded.where(F.col("status") == requests.OK)
             .select("seq", *schemas.REVIEWS.fieldNames()))
    books = run.read("books", schemas.BOOKS)
    reviews = reviews_table(spark, base, run.outputs)
    run.step("listing", lambda: listing.books_with_scores(books, reviews), fmt="json")
    return run.outputs


def publish_listings(spark: SparkSession, base: str, out: str,
                     listings: Sequence[str] = ("books", "reviews")) -> dict[str, str]:
    """Write the listings of books and of reviews as JSON lines that keep null fields."""
    run = Run(spark, base, out)
    t = run.tables
    if "books" in listings:
        run.step("books_listing", lambda: listing.books_with_scores(t["books"], t["reviews"]), fmt="json")
    if "reviews" in listings:
        run.step("reviews_listing", lambda: listing.reviews_with_titles(t["reviews"], t["books"]), fmt="json")
    return run.outputs


def merge_duplicate_books(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Merge books entered twice: write who went into whom, the new books and the moved reviews.

    ``merged_books`` tells for each book that stays how many it stands for and how it is reviewed.
    """
    run = Run(spark, base, out)
    t = run.tables
    run.step("merged_into", lambda: quality.merged_book_ids(t["books"]))
    merged = run.read("merged_into", "book_id bigint, merged_into bigint")
    run.step("reviews", lambda: quality.move_reviews(t["reviews"], merged))
    scores = listing.review_scores(run.read("reviews", schemas.REVIEWS)) \
        .select("book_id", "review_count", "average_score")
    run.step("merged_books", lambda: quality.merge_books(t["books"], merged).join(scores, "book_id", "left")
             .fillna(0, ["review_count"]))
    run.step("books", lambda: run.read("merged_books", schemas.BOOKS))
    return run.outputs


def import_requests(spark: SparkSession, files: str, out: str) -> dict[str, str]:
    """Append delivered request files to one raw table; set unreadable lines aside as they came.

    ``files`` holds a folder of JSON Lines for each kind of request that has a body. Requests that
    the raw table holds already are not added again, so files may be delivered twice.
    """
    raw, unreadable = [], []
    for kind in ("book", "review", "patch"):
        table = schemas.REQUEST_KINDS[kind]
        read, lines = read_request_lines(spark, f"{files.rstrip('/')}/{table}", schemas.TABLES[table])
        raw.append(_raw(kind, read))
        unreadable.append(lines.select(F.lit(table).alias("source"), "line"))
    out = out.rstrip("/")
    outputs = {"requests": f"{out}/requests", "unreadable": f"{out}/unreadable"}
    archive_requests(spark, reduce(DataFrame.unionByName, raw), outputs["requests"])
    lines = reduce(DataFrame.unionByName, unreadable).distinct()
    if path_exists(spark, outputs["unreadable"]):
        lines = lines.join(spark.read.schema(lines.schema).parquet(outputs["unreadable"]), ["source", "line"], "left_anti")
    lines.write.mode("append").parquet(outputs["unreadable"])
    return outputs


def index_catalogue(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the word index of the whole catalogue, from which any search is answered."""
    run = Run(spark, base, out)
    run.step("lengths", lambda: search.book_lengths(run.tables["books"]))
    run.step("words", lambda: search.word_index(run.tables["books"]))
    return run.outputs


def suggest_similar_books(spark: SparkSession, base: str, out: str, k: int = 5) -> dict[str, str]:
    """Write the weighted words of all summaries, and the k most similar books for each one."""
    run = Run(spark, base, out)
    run.step("words", lambda: similar.summary_words(run.tables["books"]))
    run.step("suggestions", lambda: similar.similar_books(run.read("words", similar.SUMMARY_WORDS), k))
    return run.outputs


def shelve_by_topic(spark: SparkSession, base: str, out: str, k: int = 14, seed: int = 17) -> dict[str, str]:
    """Write k topics learned from all summaries, each book's topic and the ten most typical words of each."""
    run = Run(spark, base, out)
    books = run.tables["books"]
    run.step("vocabulary", lambda: topics.summary_vocabulary(books))
    vocabulary = run.read("vocabulary", topics.VOCABULARY)
    run.step("terms", lambda: topics.summary_terms(books, vocabulary))
    summaries = run.read("terms", topics.SUMMARY_TERMS)
    run.step("model", lambda: topics.learn_topics(summaries, vocabulary, k, seed))
    model = run.read("model", topics.TOPIC_MODEL)
    run.step("topics", lambda: topics.assign_topics(summaries, model, k))
    run.step("typical_words", lambda: topics.typical_words(model))
    return run.outputs


def fill_catalogue_gaps(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the catalogue with the works of its authors that captured search answers list and it lacks."""
    run = Run(spark, base, out)
    run.step("books", lambda: gaps.fill_catalogue_gaps(run.tables["books"], run.tables["work_responses"]))
    return run.outputs


def index_titles(spark: SparkSession, base: str, out: str, k: int = 5) -> dict[str, str]:
    """Write the completion table of the whole catalogue, from which any typed title is completed."""
    run = Run(spark, base, out)
    run.step("completions", lambda: completion.title_completions(run.tables["books"], run.tables["reviews"], k))
    return run.outputs


def publish_author_pages(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write one page per catalogue author as JSON lines that keep null fields."""
    run = Run(spark, base, out)
    t = run.tables
    run.step("pages", lambda: authors.author_pages(t["books"], t["reviews"], t["work_responses"],
                                                   t["summary_responses"]), fmt="json")
    return run.outputs


def answer_authors(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write author answers as JSON lines, plus the fetch list of names still lacking a capture."""
    run = Run(spark, base, out)
    t = run.tables
    run.step("answers", lambda: authors.author_info(t["author_lookups"], t["work_responses"],
                                                    t["summary_responses"]), fmt="json")
    run.step("to_fetch", lambda: authors.authors_to_fetch(t["author_lookups"], t["books"], t["work_responses"],
                                                          t["summary_responses"]))
    return run.outputs
