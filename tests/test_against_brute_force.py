"""The set-based Spark jobs must equal walking the request log one request at a time."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

import brute
from bookshelf.plans import queries
from bags import as_bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def walked(folder):
    return brute.replay(folder)


def test_book_request_validation(spark, folder):
    want = {r["seq"]: brute.book_status(r["body"])[0] for r in brute.distinct(brute.rows(folder, "book_requests"))}
    got = {r.seq: r.status for r in queries.book_request_validation(spark, folder).collect()}
    assert got == want


def test_normalized_books(spark, folder):
    want = {}
    for r in brute.distinct(brute.rows(folder, "book_requests")):
        status, values = brute.book_status(r["body"])
        if status == "ok":
            want[r["seq"]] = values
    got = {r.seq: (r.title, r.author, r.summary, r.genre) for r in queries.normalized_books(spark, folder).collect()}
    assert got == want


def test_review_request_validation_and_insert(spark, folder):
    statuses, added = {}, []
    for r in brute.distinct(brute.rows(folder, "review_requests")):
        status, values = brute.review_status(r["body"])
        statuses[r["seq"]] = status
        if status == "ok":
            added.append(values)
    got = {r.seq: r.status for r in queries.review_request_validation(spark, folder).collect()}
    assert got == statuses
    stored = [(r["book_id"], r["review_text"], r["review_score"]) for r in brute.rows(folder, "reviews")]
    assert as_bag(queries.review_insert_job(spark, folder).collect()) == as_bag(stored + added)


def test_patch_request_validation(spark, folder):
    stored = {b["book_id"] for b in brute.rows(folder, "books")}
    want = {}
    for r in brute.distinct(brute.rows(folder, "patch_requests")):
        status, _ = brute.patch_content(r["body"])
        if status != "malformed" and r["book_id"] not in stored:
            status = "not_found"
        want[r["seq"]] = status
    got = {r.seq: r.status for r in queries.patch_request_validation(spark, folder).collect()}
    assert got == want


def test_book_patch_job_equals_one_at_a_time(spark, folder):
    books = {b["book_id"]: [b[c] for c in brute.TEXT] for b in brute.rows(folder, "books")}
    patches = sorted(brute.distinct(brute.rows(folder, "patch_requests")), key=lambda r: (r["received_at"], r["seq"]))
    for r in patches:
        status, change = brute.patch_content(r["body"])
        if status == "ok" and r["book_id"] in books:
            for c, v in change.items():
                books[r["book_id"]][brute.TEXT.index(c)] = v
    got = {r.book_id: list(r)[1:] for r in queries.book_patch_job(spark, folder).collect()}
    assert got == books


def test_assigned_ids_and_insert(spark, folder):
    stored = brute.rows(folder, "books")
    next_id = max((b["book_id"] for b in stored), default=0) + 1
    accepted = []
    for r in brute.distinct(brute.rows(folder, "book_requests")):
        status, values = brute.book_status(r["body"])
        if status == "ok":
            accepted.append((r["received_at"], r["seq"], values))
    accepted.sort(key=lambda a: (a[0], a[1]))
    want = {seq: next_id + i for i, (_, seq, _) in enumerate(accepted)}
    got = {r.seq: r.book_id for r in queries.assigned_book_ids(spark, folder).collect()}
    assert got == want
    inserted = queries.book_insert_job(spark, folder).collect()
    assert len(inserted) == len(stored) + len(accepted)
    assert len({r.book_id for r in inserted}) == len(inserted)


def test_catalogue_log_replay(spark, folder, walked):
    books, _, _ = walked
    got = {r.book_id: list(r)[1:] for r in queries.catalogue_log_replay(spark, folder).collect()}
    assert got == books


def test_catalogue_log_stream_ends_at_replay(spark, folder, walked):
    books, _, _ = walked
    got = {r.book_id: list(r)[1:] for r in queries.catalogue_log_stream(spark, folder).collect()}
    assert got == books


def test_replay_request_outcomes(spark, folder, walked):
    _, outcomes, _ = walked
    got = {r.seq: (r.kind, r.book_id, r.outcome) for r in queries.replay_request_outcomes(spark, folder).collect()}
    assert got == outcomes


def test_books_as_of(spark, folder):
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    books, _, _ = brute.replay(folder, until=at)
    got = {r.book_id: list(r)[1:] for r in queries.books_as_of(spark, folder, at=at).collect()}
    assert got == books


def test_book_versions(spark, folder, walked):
    _, _, versions = walked
    want = []
    for book_id, history in versions.items():
        for i, entry in enumerate(history, start=1):
            removed = len(entry) > 3 and i == len(history)
            want.append((book_id, i, entry[0], entry[2], removed, *entry[1]))
    got = queries.book_versions(spark, folder).collect()
    assert as_bag(got) == as_bag(want)


def test_books_change_feed(spark, folder, walked):
    books, _, _ = walked
    before = {b["book_id"]: [b[c] for c in brute.TEXT] for b in brute.rows(folder, "books")}
    want = []
    for i in set(before) | set(books):
        if i not in before:
            want.append((i, "insert", *books[i]))
        elif i not in books:
            want.append((i, "delete", *before[i]))
        elif before[i] != books[i]:
            want.append((i, "update", *books[i]))
    assert as_bag(queries.books_change_feed(spark, folder).collect()) == as_bag(want)


def test_author_extractions_and_info(spark, folder):
    works = brute.latest(folder, "work_responses", brute.known_work)
    summaries = brute.latest(folder, "summary_responses", brute.author_summary)
    got_works = {r.name: (r.fetched_at, r.known_work, r.status)
                 for r in queries.known_work_extraction(spark, folder).collect()}
    assert got_works == works
    got_summaries = {r.name: (r.fetched_at, r.summary, r.status)
                     for r in queries.author_summary_extraction(spark, folder).collect()}
    assert got_summaries == summaries
    names = {r["name"] for r in brute.rows(folder, "author_lookups")}
    want = {n: brute.author_info(folder, n, works, summaries) for n in names}
    got = {r.name: (r.known_work, r.summary, r.status) for r in queries.author_info(spark, folder).collect()}
    assert got == want
    streamed = {r.name: (r.known_work, r.summary, r.status)
                for r in queries.author_enrichment_stream(spark, folder).collect()}
    assert streamed == want


def test_monthly_genre_activity(spark, folder):
    genre = {b["book_id"]: ((b["genre"] or "").strip().lower() or None) for b in brute.rows(folder, "books")}
    groups = {}
    for r in brute.distinct(brute.rows(folder, "review_requests")):
        status, values = brute.review_status(r["body"])
        if status != "ok":
            continue
        book_id, _, score = values
        month = r["received_at"].date().replace(day=1)
        key = (month, genre.get(book_id), book_id in genre)
        n, scored, total = groups.get(key, (0, 0, 0.0))
        groups[key] = (n + 1, scored + (score is not None), total + (score or 0.0))
    want = [(m, g, c, n, total / scored if scored else None) for (m, g, c), (n, scored, total) in groups.items()]
    assert as_bag(queries.monthly_genre_activity(spark, folder).collect()) == as_bag(want)


def test_trending_books(spark, folder):
    from datetime import timedelta

    rows = brute.rows(folder, "review_requests")
    end = max(r["received_at"] for r in rows)
    counts = {}
    for r in brute.distinct(rows):
        status, values = brute.review_status(r["body"])
        if status != "ok" or values[0] is None:
            continue
        age = end - r["received_at"]
        if timedelta(0) <= age < timedelta(days=7):
            counts.setdefault(values[0], [0, 0])[0] += 1
        elif timedelta(days=7) <= age < timedelta(days=14):
            counts.setdefault(values[0], [0, 0])[1] += 1
    ranked = sorted(((b, recent, prior) for b, (recent, prior) in counts.items() if recent >= 1),
                    key=lambda x: (-(x[1] - x[2]), -x[1], x[0]))[:20]
    want = [(i + 1, *row) for i, row in enumerate(ranked)]
    got = [tuple(r) for r in queries.trending_books(spark, folder).orderBy("rank").collect()]
    assert got == want
