"""Reports over the sample tables against plain-Python counts of the same rules."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import brute
from bookshelf.plans import queries
from bags import as_bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def norm(text):
    if text is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).casefold()).strip()


def genre_of(text):
    if text is None:
        return None
    return text.strip().lower() or None


def accepted(folder):
    out = []
    for r in brute.distinct(brute.rows(folder, "review_requests")):
        status, values = brute.review_status(r["body"])
        if status == "ok":
            out.append((r["received_at"], *values))
    return out


def test_book_score_rolling_week(spark, folder):
    per_day = defaultdict(list)
    for at, book_id, _, score in accepted(folder):
        if book_id is not None:
            per_day[(book_id, at.date())].append(score)
    want = []
    for (book_id, day) in per_day:
        scores = [s for d in range(7) for s in per_day.get((book_id, day - timedelta(days=d)), [])]
        scored = [s for s in scores if s is not None]
        want.append((book_id, day, len(scores), len(scored), sum(scored) / len(scored) if scored else None))
    assert as_bag(queries.book_score_rolling_week(spark, folder).collect()) == as_bag(want)


def test_scores_as_of(spark, folder):
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(r["book_id"], r["review_score"]) for r in brute.rows(folder, "reviews")]
    rows += [(b, s) for t, b, _, s in accepted(folder) if t <= at]
    groups = defaultdict(list)
    for b, s in rows:
        if b is not None:
            groups[b].append(s)
    want = []
    for b, scores in groups.items():
        scored = [s for s in scores if s is not None]
        want.append((b, len(scores), len(scored), sum(scored) / len(scored) if scored else None))
    assert as_bag(queries.scores_as_of(spark, folder).collect()) == as_bag(want)


def test_daily_review_activity(spark, folder):
    days = defaultdict(lambda: [0, 0, []])
    for r in brute.distinct(brute.rows(folder, "review_requests")):
        status, values = brute.review_status(r["body"])
        day = days[r["received_at"].date()]
        if status == "ok":
            day[0] += 1
            if values[2] is not None:
                day[2].append(values[2])
        else:
            day[1] += 1
    want = [(d, a, rj, sum(s) / len(s) if s else None) for d, (a, rj, s) in days.items()]
    assert as_bag(queries.daily_review_activity(spark, folder).collect()) == as_bag(want)


def statuses(folder):
    stored = {b["book_id"] for b in brute.rows(folder, "books")}
    out = []
    for r in brute.distinct(brute.rows(folder, "book_requests")):
        out.append(("book", r, brute.book_status(r["body"])[0]))
    for r in brute.distinct(brute.rows(folder, "review_requests")):
        out.append(("review", r, brute.review_status(r["body"])[0]))
    for r in brute.distinct(brute.rows(folder, "patch_requests")):
        status = brute.patch_content(r["body"])[0]
        if status != "malformed" and r["book_id"] not in stored:
            status = "not_found"
        out.append(("patch", r, status))
    for r in brute.distinct(brute.rows(folder, "delete_requests")):
        out.append(("delete", r, "ok" if r["book_id"] in stored else "not_found"))
    return out


def test_request_status_counts_and_hourly_stream(spark, folder):
    rows = statuses(folder)
    daily = Counter((r["received_at"].date(), kind, status) for kind, r, status in rows)
    assert as_bag(queries.request_status_counts(spark, folder).collect()) == as_bag(
        (d, k, s, n) for (d, k, s), n in daily.items())
    hourly = Counter((r["received_at"].replace(minute=0, second=0, microsecond=0), kind, status)
                     for kind, r, status in rows)
    assert as_bag(queries.request_status_stream(spark, folder).collect()) == as_bag(
        (h, k, s, n) for (h, k, s), n in hourly.items())


def test_rejected_requests(spark, folder):
    want = []
    for kind, r, status in statuses(folder):
        if status != "ok":
            want.append((kind, r["seq"], r["received_at"], r.get("book_id") if kind in ("patch", "delete") else None,
                         status, r.get("body")))
    assert as_bag(queries.rejected_requests(spark, folder).collect()) == as_bag(want)


def test_book_request_activity(spark, folder):
    stored = {b["book_id"] for b in brute.rows(folder, "books")}
    acts = defaultdict(lambda: [0, 0, 0, None])
    for idx, table in ((0, "patch_requests"), (1, "delete_requests")):
        for r in brute.distinct(brute.rows(folder, table)):
            a = acts[r["book_id"]]
            a[idx] += 1
            a[3] = max(a[3], r["received_at"]) if a[3] else r["received_at"]
    for at, book_id, _, _ in accepted(folder):
        if book_id is not None:
            a = acts[book_id]
            a[2] += 1
            a[3] = max(a[3], at) if a[3] else at
    want = [(b, p, d, rv, last, b in stored) for b, (p, d, rv, last) in acts.items()]
    assert as_bag(queries.book_request_activity(spark, folder).collect()) == as_bag(want)


def test_normal_form_reports(spark, folder):
    books = brute.rows(folder, "books")
    groups = defaultdict(list)
    for b in books:
        t, a = norm(b["title"]), norm(b["author"])
        if t and a:
            groups[(t, a)].append(b["book_id"])
    want = [(t, a, len(ids), sorted(ids), min(ids)) for (t, a), ids in groups.items() if len(ids) >= 2]
    assert as_bag(queries.duplicate_books(spark, folder).collect()) == as_bag(want)

    variants = defaultdict(lambda: [set(), 0])
    for b in books:
        n = norm(b["genre"])
        if n:
            variants[n][0].add(b["genre"])
            variants[n][1] += 1
    want = [(n, sorted(v), len(v), c) for n, (v, c) in variants.items()]
    assert as_bag(queries.genre_variants(spark, folder).collect()) == as_bag(want)

    exact = {b["author"] for b in books if b["author"] is not None}
    by_norm = defaultdict(set)
    for a in exact:
        by_norm[norm(a)].add(a)
    names = {r["name"] for r in brute.rows(folder, "author_lookups") if r["name"] is not None}
    want = [(n, sorted(by_norm[norm(n)])) for n in names if n not in exact and norm(n) and norm(n) in by_norm]
    assert as_bag(queries.author_name_variants(spark, folder).collect()) == as_bag(want)

    stored = defaultdict(list)
    for b in books:
        t, a = norm(b["title"]), norm(b["author"])
        if t and a:
            stored[(t, a)].append(b["book_id"])
    want = []
    for r in brute.distinct(brute.rows(folder, "book_requests")):
        status, values = brute.book_status(r["body"])
        if status == "ok":
            key = (norm(values[0]), norm(values[1]))
            if key[0] and key[1] and key in stored:
                want.append((r["seq"], r["received_at"], sorted(stored[key])))
    assert as_bag(queries.duplicate_add_requests(spark, folder).collect()) == as_bag(want)


def test_duplicate_book_clusters(spark, folder):
    books = brute.rows(folder, "books")
    parent = {b["book_id"]: b["book_id"] for b in books}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = defaultdict(list)
    for b in books:
        t, a, s = norm(b["title"]), norm(b["author"]), norm(b["summary"])
        if t and a:
            keys[("t", t, a)].append(b["book_id"])
        if s is not None and len(s) >= 100:
            keys[("s", s)].append(b["book_id"])
    for ids in keys.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for b in books:
        members[find(b["book_id"])].append(b["book_id"])
    want = [(i, min(ids), len(ids)) for ids in members.values() if len(ids) >= 2 for i in ids]
    assert as_bag(queries.duplicate_book_clusters(spark, folder).collect()) == as_bag(want)


def test_incomplete_and_by_author(spark, folder):
    books = brute.rows(folder, "books")
    want = []
    for b in books:
        missing = [c for c in brute.TEXT if b[c] is None or b[c].strip() == "" or b[c].isspace()]
        if missing:
            want.append((b["book_id"], missing))
    assert as_bag(queries.incomplete_books(spark, folder).collect()) == as_bag(want)

    name = next(b["author"] for b in sorted(books, key=lambda b: b["book_id"])
                if b["author"] is not None and b["author"].strip())
    scores = defaultdict(list)
    for r in brute.rows(folder, "reviews"):
        if r["review_score"] is not None:
            scores[r["book_id"]].append(r["review_score"])
    want = [(b["book_id"], b["title"], b["author"], b["genre"],
             sum(scores[b["book_id"]]) / len(scores[b["book_id"]]) if scores[b["book_id"]] else None)
            for b in books if norm(b["author"]) and norm(b["author"]) == norm(name)]
    assert as_bag(queries.books_by_author(spark, folder).collect()) == as_bag(want)


def test_author_joins(spark, folder):
    works = brute.latest(folder, "work_responses", brute.known_work)
    summaries = brute.latest(folder, "summary_responses", brute.author_summary)
    books = brute.rows(folder, "books")
    want = []
    for b in books:
        work, summary, status = brute.author_info(folder, b["author"], works, summaries)
        want.append((b["book_id"], b["title"], b["author"], work, summary, status))
    assert as_bag(queries.books_with_author_info(spark, folder).collect()) == as_bag(want)

    daily = Counter()
    for r in brute.distinct(brute.rows(folder, "author_lookups")):
        daily[(r["received_at"].date(), brute.author_info(folder, r["name"], works, summaries)[2])] += 1
    assert as_bag(queries.author_lookup_outcomes_daily(spark, folder).collect()) == as_bag(
        (d, s, n) for (d, s), n in daily.items())

    by_author = defaultdict(list)
    for b in books:
        if b["author"] is not None:
            by_author[b["author"]].append(norm(b["title"]))
    want = []
    for author, titles in by_author.items():
        if author in works:
            _, work, status = works[author]
            if status == "ok" and work is not None and norm(work) and norm(work) not in titles:
                want.append((author, work, len(titles)))
    assert as_bag(queries.known_works_not_in_catalogue(spark, folder).collect()) == as_bag(want)
