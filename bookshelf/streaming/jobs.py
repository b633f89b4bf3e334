"""Structured Streaming jobs that keep catalogue outputs current as the request log grows.

Each job reads request tables with ``readStream`` and their declared schemas,
keeps its state in Spark's state store (deduplication by ``seq``, running
aggregates keyed by book, name or hour) and writes to folders under ``out``,
with one checkpoint folder per streaming query. Stopping a job and starting it
again with the same ``out`` resumes from the last committed micro-batch: file
sinks commit through their metadata log, and ``foreachBatch`` writers skip a
replayed batch's completed folder or append its same rows again, which readers
drop by key, so no request is applied twice or lost and nothing is deleted.

Nothing is dropped for lateness. A request logged weeks after it was received
still counts under its receipt time, so the deduplication and hourly-count
state carries no watermark and grows with the number of distinct keys.

With ``available_now=True`` (the default) a job processes everything present
and stops; with ``False`` it keeps running and the started queries are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from bookshelf import schemas
from bookshelf.functions.answers import author_summary, known_work
from bookshelf.functions.text import utc_hour
from bookshelf.operators.authors import answer_for, combine_answers, latest_captures
from bookshelf.operators.changes import apply_column_values, latest_column_values
from bookshelf.operators.replay import ChangeLog
from bookshelf.operators.requests import (
    OK, accepted_reviews, decoded_review_requests, request_statuses, validated_patches,
)
from bookshelf.operators.shifts import SCORES, SHIFTS, score_shifts
from bookshelf.session import is_complete, output_folder, path_exists
from bookshelf.sources import Tables
from bookshelf.streaming.sources import (
    BATCH_COLUMN, UpsertLog, append_batch, read_batches, stream_request_table,
)


class StreamRun:
    """The output and checkpoint folders of one streaming job."""

    def __init__(self, spark: SparkSession, base: str, out: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True):
        self.spark = spark
        self.base = base.rstrip("/")
        self.out = out.rstrip("/")
        self.max_files = max_files_per_trigger
        self.available_now = available_now
        self.started: list[StreamingQuery] = []

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def stream(self, table: str) -> DataFrame:
        return stream_request_table(self.spark, self.base, table, self.max_files)

    def table(self, name: str) -> DataFrame:
        return Tables(self.spark, self.base)[name]

    def start(self, writer, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.out}/_checkpoints/{name}")
        if self.available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        self.started.append(query)
        return query

    def finish(self) -> None:
        """Wait for every started query when running to completion."""
        if self.available_now:
            for query in self.started:
                query.awaitTermination()


def unified_log(streams: dict[str, DataFrame]) -> DataFrame:
    """Project request tables of several kinds onto the columns of the unified request log."""
    parts = []
    for kind, df in streams.items():
        cols = set(df.columns)

        def pick(name, kind_type):
            return F.col(name) if name in cols else F.lit(None).cast(kind_type).alias(name)

        parts.append(df.select("seq", F.lit(kind).alias("kind"), "received_at", pick("book_id", "bigint"),
                               pick("body", "string"), pick("name", "string")))
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    return log


def _quarantine_rows(df: DataFrame, kind: str) -> DataFrame:
    book_id = F.col("book_id") if kind in ("patch", "delete") else F.lit(None).cast("bigint")
    return df.where(F.col("status") != OK).select(
        F.lit(kind).alias("kind"), "seq", "received_at", book_id.alias("book_id"), "status", "body")


def request_log_dedup(run: StreamRun) -> DataFrame:
    """One request log holding every distinct request of the five tables exactly once."""
    streams = {kind: run.stream(table) for kind, table in schemas.REQUEST_KINDS.items()}
    deduped = unified_log(streams).dropDuplicates(["seq"])
    run.start(deduped.writeStream.format("parquet").outputMode("append")
              .option("path", run.path("request_log")), "request_log")
    run.finish()
    return run.spark.read.schema(schemas.REQUEST_LOG).parquet(run.path("request_log"))


ADDED_REVIEWS = StructType([StructField("seq", LongType())] + list(schemas.REVIEWS.fields))


def review_ingest(run: StreamRun) -> DataFrame:
    """Stored reviews plus every distinct accepted review request, appended batch by batch."""
    decoded = decoded_review_requests(run.stream("review_requests"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_batch(batch.where(F.col("status") == OK).select("seq", *schemas.REVIEWS.fieldNames()),
                     run.path("reviews_added"), batch_id)
        append_batch(_quarantine_rows(batch, "review"), run.path("quarantine"), batch_id)
        batch.unpersist()

    run.start(decoded.writeStream.foreachBatch(each_batch), "reviews")
    run.finish()
    added = read_batches(run.spark, run.path("reviews_added"), ADDED_REVIEWS, ["seq"])
    return run.table("reviews").select(*schemas.REVIEWS.fieldNames()) \
              .unionByName(added.select(*schemas.REVIEWS.fieldNames()))


def _score_sums(df: DataFrame) -> DataFrame:
    return df.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("review_score").alias("scored_count"),
        F.sum("review_score").alias("score_sum"))


def live_scores(run: StreamRun) -> DataFrame:
    """Per-book review counts and mean scores over stored reviews and streamed accepted requests."""
    stored_path, done = output_folder(run.spark, run.path("stored_scores"))
    if not done:
        _score_sums(run.table("reviews")).write.mode("errorifexists").parquet(stored_path)
    streamed = _score_sums(accepted_reviews(run.stream("review_requests")))
    log = UpsertLog(run.path("stream_scores"), ["book_id"])
    run.start(streamed.writeStream.outputMode("update").foreachBatch(log.write_batch), "scores")
    run.finish()
    stored = run.spark.read.schema(schemas.SCORES).parquet(stored_path)
    combined = stored.unionByName(log.current(run.spark, schemas.SCORES))
    return combined.groupBy("book_id").agg(
        F.sum("review_count").alias("review_count"),
        F.sum("scored_count").alias("scored_count"),
        F.try_divide(F.sum("score_sum"), F.sum("scored_count")).alias("average_score"))


def score_shift_alerts(run: StreamRun, n: int = 20, shift: float = 1.0) -> DataFrame:
    """Books whose scores changed lastingly, over receipts of stored reviews and streamed accepted requests.

    Each batch searches the books that it has reviews of, and no others, from their first score on, since a
    review logged late may change earlier alerts. Their new alerts stand in place of all the old ones; a row
    with alert 0 says that a batch searched the book. See ``score_shifts`` for what makes an alert.
    """
    def scores(reviews: DataFrame, key: str, requested: bool) -> DataFrame:
        return reviews.where(F.col("book_id").isNotNull() & F.col("review_score").between(1, 5)).select(
            "book_id", "received_at", F.lit(requested).alias("requested"), F.col(key).alias("id"), "review_score")

    stored_path, done = output_folder(run.spark, run.path("stored_scores"))
    if not done:
        receipts = run.table("review_receipts").dropDuplicates(["receipt_id"])
        scores(receipts, "receipt_id", False).write.mode("errorifexists").parquet(stored_path)
    stored = run.spark.read.schema(SCORES).parquet(stored_path)
    added_path, log = run.path("scores_added"), UpsertLog(run.path("alerts"), ["book_id", "alert"])
    if not is_complete(run.spark, f"{log.path}/{BATCH_COLUMN}=-1"):
        log.write_batch(score_shifts(stored, n, shift), -1)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, added_path, batch_id)
        added = read_batches(run.spark, added_path, SCORES, ["id"])
        newest = run.spark.read.schema(SCORES).parquet(f"{added_path}/{BATCH_COLUMN}={batch_id}")
        books = newest.select("book_id").distinct()
        found = score_shifts(stored.unionByName(added).join(books, "book_id", "left_semi"), n, shift)
        log.write_batch(found.unionByName(books.withColumn("alert", F.lit(0)), allowMissingColumns=True), batch_id)

    streamed = scores(accepted_reviews(run.stream("review_requests")), "seq", True)
    run.start(streamed.writeStream.foreachBatch(each_batch), "score_shifts")
    run.finish()
    rows = log.read_all(run.spark, SHIFTS)
    searched = rows.where(F.col("alert") == 0).groupBy("book_id").agg(F.max(BATCH_COLUMN).alias("_last"))
    return rows.join(searched, "book_id", "left") \
        .where((F.col("alert") > 0) & (F.col(BATCH_COLUMN) == F.coalesce("_last", F.lit(-1)))) \
        .select(*SHIFTS.fieldNames()).dropDuplicates(["book_id", "alert"])


def patch_upsert(run: StreamRun) -> DataFrame:
    """The stored catalogue with streamed accepted patches merged column by column."""
    books = run.table("books")
    validated = validated_patches(run.stream("patch_requests"), books)
    run.start(_quarantine_rows(validated, "patch").writeStream.format("parquet").outputMode("append")
              .option("path", run.path("quarantine")), "quarantine")
    latest = latest_column_values(validated.where(F.col("status") == OK))
    log = UpsertLog(run.path("patched"), ["book_id"])
    run.start(latest.writeStream.outputMode("update").foreachBatch(log.write_batch), "patches")
    run.finish()
    return apply_column_values(books, log.current(run.spark, schemas.LATEST_COLUMNS))


def hourly_status_counts(run: StreamRun) -> DataFrame:
    """Distinct requests per UTC hour of receipt, kind and status, over four request streams."""
    statuses = request_statuses(run.stream("book_requests"), run.stream("review_requests"),
                                run.stream("patch_requests"), run.stream("delete_requests"), run.table("books"))
    counts = statuses.groupBy(utc_hour(F.col("received_at")).alias("window_start"), "kind", "status") \
                     .agg(F.count(F.lit(1)).alias("requests"))
    log = UpsertLog(run.path("hourly_counts"), ["window_start", "kind", "status"])
    run.start(counts.writeStream.outputMode("update").foreachBatch(log.write_batch), "hourly_counts")
    run.finish()
    return log.current(run.spark, schemas.HOURLY_COUNTS)


def author_enrichment(run: StreamRun) -> DataFrame:
    """Answers for every distinct looked-up name from the latest streamed captures."""
    names = run.stream("author_lookups").select("name").dropDuplicates(["name"])
    run.start(names.writeStream.format("parquet").outputMode("append").option("path", run.path("names")), "names")
    logs = {}
    for service, table, extract, value in (("work", "work_responses", known_work, "known_work"),
                                           ("summary", "summary_responses", author_summary, "summary")):
        log = UpsertLog(run.path(f"{service}_answers"), ["name"])
        logs[service] = log

        def each_batch(batch: DataFrame, batch_id: int, log=log, extract=extract, value=value) -> None:
            answer = extract(F.col("body"))
            log.write_batch(batch.select("name", "fetched_at", answer["value"].alias(value),
                                         answer["status"].alias("status")), batch_id)

        latest = latest_captures(run.stream(table))
        run.start(latest.writeStream.outputMode("update").foreachBatch(each_batch), f"{service}_answers")
    run.finish()
    looked_up = run.spark.read.schema("name string").parquet(run.path("names"))
    answers = combine_answers(logs["work"].current(run.spark, schemas.ANSWER_COLUMNS["work"]),
                              logs["summary"].current(run.spark, schemas.ANSWER_COLUMNS["summary"]))
    return answer_for(looked_up, answers).select("name", "known_work", "summary", "status")


def catalogue_log(run: StreamRun) -> DataFrame:
    """The catalogue after the change log read so far, refreshed after every micro-batch.

    New ids follow receipt order and a late-logged add moves the ids of adds
    received after it, so each batch appends its requests to the change log
    and replays the whole log into a new catalogue snapshot.
    """
    books = run.table("books")
    streams = {kind: run.stream(schemas.REQUEST_KINDS[kind]) for kind in ("book", "patch", "delete")}
    log = unified_log(streams).dropDuplicates(["seq"])
    log_path, snapshots = run.path("change_log"), run.path("catalogue")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, log_path, batch_id)
        append_batch(replay_catalogue(run.spark, books, log_path), snapshots, batch_id)

    run.start(log.writeStream.foreachBatch(each_batch), "catalogue")
    run.finish()
    if not path_exists(run.spark, snapshots):
        return books.select(*schemas.BOOKS.fieldNames())
    versions = run.spark.read.schema(StructType(list(schemas.BOOKS.fields) + [schemas.batch_field()])) \
                        .parquet(snapshots)
    newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    return versions.where(F.col(BATCH_COLUMN) == newest).select(*schemas.BOOKS.fieldNames()) \
                   .dropDuplicates(["book_id"])


def replay_catalogue(spark: SparkSession, books: DataFrame, log_path: str) -> DataFrame:
    """Replay the unified change log stored at ``log_path`` over ``books``."""
    log = read_batches(spark, log_path, schemas.REQUEST_LOG, ["seq"])
    adds = log.where(F.col("kind") == "book").select("seq", "received_at", "body")
    patches = log.where(F.col("kind") == "patch").select("seq", "received_at", "book_id", "body")
    deletes = log.where(F.col("kind") == "delete").select("seq", "received_at", "book_id")
    return ChangeLog(books, adds, patches, deletes).final_books()
