"""Reports on reviews by the time they came in, against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

import brute
from bookshelf.operators import reviews
from bookshelf.plans import queries
from bookshelf.schemas import REVIEW_RECEIPTS, REVIEW_REQUESTS
from test_suggestions import _norm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def dated(base):
    """(book_id, received_at, score) of all reviews."""
    receipts = {r["receipt_id"]: r for r in brute.rows(base, "review_receipts")}
    found = [(r["book_id"], r["received_at"].replace(tzinfo=None), r["review_score"]) for r in receipts.values()]
    for r in brute.distinct(brute.rows(base, "review_requests")):
        status, values = brute.review_status(r["body"])
        if status == "ok":
            found.append((values[0], r["received_at"].replace(tzinfo=None), values[2]))
    return sorted((r for r in found if r[0] is not None), key=lambda r: r[:2])


def _mean(scores):
    scores = [s for s in scores if s is not None]
    return pytest.approx(sum(scores) / len(scores), nan_ok=True) if scores else None


def test_report_has_every_subtotal(spark, base, dated):
    books = {b["book_id"]: ((b["genre"] or "").strip().lower() or None, _norm(b["author"]) or None) for b in brute.rows(base, "books")}
    groups = defaultdict(list)
    for book_id, at, score in dated:
        if book_id in books:
            values = (*books[book_id], at.date().replace(day=1))
            for chosen in range(8):
                names = [n for i, n in enumerate(("genre", "author", "month")) if chosen >> i & 1]
                groups["+".join(names) or "total", *[v if chosen >> i & 1 else None for i, v in enumerate(values)]].append((book_id, score))
    rows = queries.score_report(spark, base).collect()
    assert len(rows) == len(groups)
    for r in rows:
        own = groups[r.level, r.genre, r.author, r.month]
        assert (r.reviews, r.books) == (len(own), len({b for b, _ in own})) and r.average_score == _mean(s for _, s in own)


def _bursts(dated, gap, n):
    runs = []
    for book_id, at, score in dated:
        if not runs or runs[-1][0] != book_id or at - runs[-1][1][-1][0] > gap:
            runs.append((book_id, []))
        runs[-1][1].append((at, score))
    return {(b, own[0][0]): (own[-1][0], len(own), _mean(s for _, s in own),
                             _mean(s for other, at, s in dated if other == b and at < own[0][0]))
            for b, own in runs if len(own) >= n}


def test_bursts_are_found_with_the_scores_before_them(spark, base, dated):
    for gap, n in ((3_600, 5), (86_400, 3)):
        rows = queries.review_bursts(spark, base, gap, n).collect()
        expected = _bursts(dated, timedelta(seconds=gap), n)
        assert {(r.book_id, r.started_at): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_a_gap_counts_to_the_microsecond(spark):
    start = datetime(2023, 12, 31, 23, 30)
    at = [start, start + timedelta(hours=1), start + timedelta(hours=2, microseconds=1), start + timedelta(hours=2, microseconds=1)]
    receipts = spark.createDataFrame([(i, t, 1, None if i == 1 else float(i)) for i, t in enumerate(at)] * 2, REVIEW_RECEIPTS)
    dated = reviews.dated_reviews(receipts, spark.createDataFrame([], REVIEW_REQUESTS))
    assert sorted(map(tuple, reviews.review_bursts(dated, n=2).collect())) == [
        (1, at[0], at[1], 2, 0.0, None), (1, at[2], at[3], 2, 2.5, 0.0)]


def test_a_popular_book_is_put_together_from_few_rows(spark):
    start = datetime(2024, 5, 1, 10)
    rows = [(1, start - timedelta(days=1), 1.0)] + [(1, start + timedelta(seconds=4 * i), float(i % 5)) for i in range(2_700)]
    dated = spark.createDataFrame(rows, "book_id long, received_at timestamp, review_score double")
    assert reviews.run_parts(dated, 3_600).count() == 4  # a review the day before, and three hours
    assert list(map(tuple, reviews.review_bursts(dated).collect())) == [(1, start, rows[-1][1], 2_700, 2.0, 1.0)]
