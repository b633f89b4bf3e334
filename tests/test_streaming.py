"""Streaming jobs stopped and started again as new request files land: the final
result equals the batch job over everything, and nothing is counted twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bookshelf import streaming
from bookshelf.plans import queries
from bags import as_bag

PARTS = 3


@pytest.fixture(scope="module")
def landing(spark, sf001, tmp_path_factory):
    """A catalogue folder whose request tables are folders of files, filled in parts.

    Part 0 of each request table is present at first; ``land(i)`` adds part i.
    Every part repeats a few rows of the part before it, like a redelivery.
    """
    base = str(tmp_path_factory.mktemp("landing"))
    for name in ("books", "reviews", "work_responses", "summary_responses"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    tables = ("book_requests", "review_requests", "patch_requests", "delete_requests", "author_lookups")
    parts = {}
    for name in tables:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        bucket = F.pmod(F.xxhash64("seq"), F.lit(PARTS))
        parts[name] = [df.where(bucket == i) for i in range(PARTS)]

    def land(i):
        for name in tables:
            rows = parts[name][i]
            if i > 0:
                rows = rows.unionByName(parts[name][i - 1].limit(5))
            rows.coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")

    land(0)
    return base, land


def _run(spark, base, out):
    return streaming.StreamRun(spark, base, out, max_files_per_trigger=1)


def test_resume_after_stops(spark, sf001, landing, tmp_path):
    base, land = landing
    out = {name: str(tmp_path / name) for name in ("log", "reviews", "scores", "patches", "hourly", "authors")}
    for i in range(1, PARTS + 1):
        log = streaming.request_log_dedup(_run(spark, base, out["log"]))
        reviews = streaming.review_ingest(_run(spark, base, out["reviews"]))
        scores = streaming.live_scores(_run(spark, base, out["scores"]))
        patched = streaming.patch_upsert(_run(spark, base, out["patches"]))
        hourly = streaming.hourly_status_counts(_run(spark, base, out["hourly"]))
        answers = streaming.author_enrichment(_run(spark, base, out["authors"]))
        if i < PARTS:
            land(i)

    assert log.count() == log.select("seq").distinct().count()
    assert as_bag(log.collect()) == as_bag(queries.request_log_dedup_stream(spark, sf001).collect())
    assert as_bag(reviews.collect()) == as_bag(queries.review_insert_job(spark, sf001).collect())
    assert as_bag(scores.collect()) == as_bag(queries.scores_as_of(spark, sf001, at=_far_future()).collect())
    assert as_bag(patched.collect()) == as_bag(queries.book_patch_job(spark, sf001).collect())
    daily = queries.request_status_counts(spark, sf001).agg(F.sum("requests")).first()[0]
    assert hourly.agg(F.sum("requests")).first()[0] == daily
    assert as_bag(answers.collect()) == as_bag(queries.author_info(spark, sf001).collect())

    again = streaming.review_ingest(_run(spark, base, out["reviews"]))
    assert again.count() == reviews.count()


def _far_future():
    from datetime import datetime, timezone
    return datetime(2100, 1, 1, tzinfo=timezone.utc)
