"""Maintenance runs: outputs land under their own folder, inputs stay untouched,
reruns finish without applying or archiving a request twice."""

from __future__ import annotations

import glob
import json
import os

import brute
import pytest

from bookshelf.plans import jobs, queries
from bookshelf.schemas import BOOKS
from bookshelf.sources import write_table
from bags import as_bag


def _snapshot(folder):
    return sorted((p, os.path.getsize(p), os.path.getmtime(p)) for p in glob.glob(f"{folder}/*.parquet"))


def test_insert_books_run(spark, sf001, work_dir):
    before = _snapshot(sf001)
    out = f"{work_dir}/insert"
    first = jobs.insert_books(spark, sf001, out)
    books = spark.read.schema(BOOKS).parquet(first["books"])
    assert as_bag(books.collect()) == as_bag(queries.book_insert_job(spark, sf001).collect())
    archived = spark.read.parquet(first["archive"])
    distinct_seq = spark.read.parquet(f"{sf001}/book_requests.parquet").select("seq").distinct().count()
    assert archived.count() == distinct_seq
    rejected = spark.read.parquet(first["quarantine"])
    statuses = queries.book_request_validation(spark, sf001)
    assert rejected.count() == statuses.where("status != 'ok'").count()
    assert set(r.status for r in rejected.select("status").distinct().collect()) <= {
        "malformed", "missing_field", "bad_value"}

    second = jobs.insert_books(spark, sf001, out)
    assert second == first
    assert spark.read.parquet(second["archive"]).count() == distinct_seq
    assert _snapshot(sf001) == before


def test_stopped_step_is_redone_in_a_new_folder(spark, sf001, work_dir):
    out = f"{work_dir}/patch"
    os.makedirs(f"{out}/books")
    with open(f"{out}/books/part-00000-left-by-a-stopped-run.parquet", "wb") as f:
        f.write(b"")
    outputs = jobs.patch_books(spark, sf001, out)
    assert outputs["books"] == f"{out}/books.attempt-1"
    got = spark.read.schema(BOOKS).parquet(outputs["books"])
    assert as_bag(got.collect()) == as_bag(queries.book_patch_job(spark, sf001).collect())


def test_daily_run_matches_a_walk_through_the_log(spark, sf001, work_dir):
    outputs = jobs.daily_run(spark, sf001, f"{work_dir}/daily")
    books, outcomes, _ = brute.replay(sf001)
    scores = {}
    stored = [(r["book_id"], r["review_score"]) for r in brute.rows(sf001, "reviews")]
    judged = [brute.review_status(r["body"]) for r in brute.distinct(brute.rows(sf001, "review_requests"))]
    for book_id, score in stored + [(v[0], v[2]) for status, v in judged if status == "ok"]:
        if score is not None:
            scores.setdefault(book_id, []).append(score)
    listing = spark.read.schema(
        "book_id bigint, title string, author string, summary string, genre string, average_score double"
    ).json(outputs["listing"]).collect()
    assert {r.book_id for r in listing} == set(books)
    for row in listing:
        own = scores.get(row.book_id)
        assert row.average_score == (pytest.approx(sum(own) / len(own)) if own else None)
    refused = sum(o[2] != "ok" for o in outcomes.values()) + sum(status != "ok" for status, _ in judged)
    assert spark.read.parquet(outputs["quarantine"]).count() == refused


def test_payloads_keep_their_bodies(spark, sf001, work_dir):
    # Made-up bodies with odd spacing, escapes and broken text.
    bodies = ['{ "title" : "A\\u00e9",\t"author":"B" }', "{'title': 1}", "", None, '{"title":"x","author":null} ']
    with open(f"{work_dir}/sent.json", "w", encoding="utf-8") as f:
        for i, body in enumerate(bodies):
            f.write(json.dumps({"seq": 9_000_000 + i, "received_at": f"2025-01-0{i + 1}T00:00:00Z", "body": body}) + "\n")
    outputs = jobs.insert_books(spark, sf001, f"{work_dir}/out", payloads=f"{work_dir}/sent.json")
    archived = {r.seq - 9_000_000: r.body for r in spark.read.parquet(outputs["archive"]).collect()}
    assert archived == dict(enumerate(bodies))
    assert spark.read.parquet(outputs["quarantine"]).count() == 3


def test_removal_and_review_runs_can_be_repeated(spark, sf001, work_dir):
    for job in (jobs.delete_books, jobs.insert_reviews, jobs.replay_catalogue):
        first = job(spark, sf001, f"{work_dir}/{job.__name__}")
        counts = {name: spark.read.parquet(path).count() for name, path in first.items()}
        assert job(spark, sf001, f"{work_dir}/{job.__name__}") == first
        assert {name: spark.read.parquet(path).count() for name, path in first.items()} == counts


def test_listing_json_keeps_nulls(spark, sf001, work_dir):
    outputs = jobs.publish_listings(spark, sf001, f"{work_dir}/listings")
    lines = []
    for part in glob.glob(f"{outputs['books_listing']}/part-*.json"):
        with open(part, encoding="utf-8") as f:
            lines += [json.loads(line) for line in f]
    assert len(lines) == spark.read.parquet(f"{sf001}/books.parquet").count()
    assert all(set(row) == {"book_id", "title", "author", "summary", "genre", "average_score"} for row in lines)
    assert any(row["average_score"] is None for row in lines) or any(row["genre"] is None for row in lines)


def test_author_answers_with_fetch_list(spark, sf001, work_dir):
    outputs = jobs.answer_authors(spark, sf001, f"{work_dir}/authors")
    answers = spark.read.schema("name string, known_work string, summary string, status string") \
                   .json(outputs["answers"])
    assert as_bag(answers.collect()) == as_bag(queries.author_info(spark, sf001).collect())
    assert spark.read.parquet(outputs["to_fetch"]).count() == queries.authors_to_fetch(spark, sf001).count()


def test_write_refuses_to_replace_its_own_input(spark, sf001, work_dir):
    target = f"{work_dir}/books"
    spark.read.parquet(f"{sf001}/books.parquet").write.parquet(target)
    df = spark.read.parquet(target)
    with pytest.raises(ValueError):
        write_table(df.where("book_id > 10"), target, mode="overwrite")
    assert spark.read.parquet(target).count() == df.count()
