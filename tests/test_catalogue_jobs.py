"""Search, author pages, merged duplicates and imported files against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bookshelf.functions.text import is_blank
from bookshelf.plans import jobs, queries
from bookshelf.schemas import REVIEWS


def _norm(text):
    return " ".join(unicodedata.normalize("NFKC", text or "").casefold().split())


def _mean(scores):
    scores = [s for s in scores if s is not None]
    return pytest.approx(sum(scores) / len(scores), nan_ok=True) if scores else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def books(spark, base):
    return sorted(spark.read.parquet(f"{base}/books.parquet").distinct().collect(), key=lambda b: b.book_id)


@pytest.fixture(scope="module")
def reviews(spark, base):
    return spark.read.parquet(f"{base}/reviews.parquet").collect()


def test_search_ranks_books_by_their_words(spark, base, books):
    def words(text):
        return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in _norm(text)).split()

    counts = {b.book_id: Counter(w for t in (b.title, b.author, b.summary) for w in words(t)) for b in books}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    scores = Counter()
    for word in ("dragon", "kingdom"):
        having = sum(word in c for c in counts.values())
        for book, c in counts.items():
            if word in c:
                size = 0.25 + 0.75 * sum(c.values()) / mean
                scores[book] += math.log(1 + (len(counts) - having + 0.5) / (having + 0.5)) * 2.2 * c[word] / (
                    c[word] + 1.2 * size)
    expected = sorted(((-round(s, 6), b) for b, s in scores.items()))[:10]
    found = queries.catalogue_search(spark, base, "Kingdom  DRAGON dragon").orderBy("rank").collect()
    assert [r.book_id for r in found] == [b for _, b in expected]
    assert [r.score for r in found] == pytest.approx([-s for s, _ in expected], abs=2e-6)
    assert queries.catalogue_search(spark, base, " !").count() == 0


def test_duplicates_are_merged_once_and_keep_their_reviews(spark, base, books, reviews, tmp_path):
    groups = defaultdict(list)
    for b in books:
        named = _norm(b.title) and _norm(b.author)
        groups[(_norm(b.title), _norm(b.author)) if named else b.book_id].append(b)
    kept = {b.book_id: group[0].book_id for group in groups.values() for b in group}
    scores = defaultdict(list)
    for r in reviews:
        scores[kept.get(r.book_id, r.book_id)].append(r.review_score)
    found = {r.book_id: r for r in queries.duplicate_book_merge_job(spark, base).collect()}
    assert len(found) == len(groups)
    for group in groups.values():
        first, row = group[0], found[group[0].book_id]
        assert (row.title, row.author, row.merged_count) == (first.title, first.author, len(group))
        for column in ("summary", "genre"):
            assert row[column] == next((b[column] for b in group if _norm(b[column])), first[column])
        assert row.review_count == len(scores[first.book_id]) and row.average_score == _mean(scores[first.book_id])

    once = jobs.merge_duplicate_books(spark, base, str(tmp_path / "once"))
    assert spark.read.parquet(once["reviews"]).count() == len(reviews)
    again = tmp_path / "merged"
    spark.read.parquet(once["books"]).write.parquet(f"{again}/books.parquet")
    spark.read.schema(REVIEWS).parquet(once["reviews"]).write.parquet(f"{again}/reviews.parquet")
    twice = jobs.merge_duplicate_books(spark, str(again), str(tmp_path / "twice"))
    for name in ("books", "reviews"):
        a, b = spark.read.parquet(once[name]), spark.read.parquet(twice[name])
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert spark.read.parquet(twice["merged_into"]).isEmpty()


def test_every_author_has_one_page_with_all_books(spark, base, books, reviews):
    answers = {r.author: r for r in queries.books_with_author_info(spark, base).collect() if r.status == "ok"}
    scores = defaultdict(list)
    for r in reviews:
        scores[r.book_id].append(r.review_score)
    authors = defaultdict(list)
    for b in books:
        if _norm(b.author):
            authors[_norm(b.author)].append(b)
    found = {r.norm_author: r for r in queries.author_pages(spark, base).collect()}
    assert found.keys() == authors.keys()
    for name, shelf in authors.items():
        spellings = [s for s, _ in sorted(Counter(b.author for b in shelf).items(), key=lambda i: (-i[1], i[0]))]
        answer = next((answers[s] for s in spellings if s in answers), None)
        page = found[name]
        assert page.author == spellings[0]
        assert (page.known_work, page.summary) == ((answer.known_work, answer.author_summary) if answer else (None, None))
        assert [(b.book_id, b.title, b.genre) for b in page.books] == [(b.book_id, b.title, b.genre) for b in shelf]
        assert all(b.average_score == _mean(scores[b.book_id]) for b in page.books)
        own = [s for b in shelf for s in scores[b.book_id]]
        assert page.review_count == len(own) and page.average_score == _mean(own)


def test_reviews_are_listed_for_any_spelling(spark, base, books, reviews):
    name = next(b.author for b in books if _norm(b.author))
    own = {b.book_id: b for b in books if _norm(b.author) == _norm(name)}
    expected = Counter((r.book_id, own[r.book_id].title, own[r.book_id].author, r.review_text)
                       for r in reviews if r.book_id in own)
    assert Counter(map(tuple, queries.review_listing_by_author(spark, base).collect())) == expected
    other = unicodedata.normalize("NFD", f" {name.upper()}\t")
    assert Counter(map(tuple, queries.review_listing_by_author(spark, base, other).collect())) == expected
    for nobody in (" ", None):
        assert queries.review_listing_by_author(spark, base, nobody).isEmpty()
        assert queries.books_by_author(spark, base, nobody).isEmpty()


def test_separator_characters_are_white_space(spark):
    texts = ["\x1c", " \x1f\n", "\x1ea", "", None, "a"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_blank(F.col("t"))).collect()
    assert {t: blank for t, blank in rows} == {t: not _norm(t) for t in texts}


def test_delivered_files_are_imported_once(spark, tmp_path):
    # Made-up deliveries: odd bodies that must survive, a repeated line and two unreadable ones.
    at = '"received_at":"2025-01-02T03:04:05.678901Z"'
    lines = {
        "book_requests": [f'{{"seq":1,{at},"body":"{{\\"a\\": 1,\\r\\n \\u00e9"}}', f'{{"seq":1,{at},"body":"{{\\"a\\": 1,\\r\\n \\u00e9"}}',
                          f'{{"seq":2,{at},"body":""}}', f'{{"seq":3,{at},"body":"cut"'],
        "review_requests": [f'{{"seq":4,{at},"body":null}}', "<html>"],
        "patch_requests": [f'{{"seq":5,{at},"book_id":7,"body":" "}}'],
    }
    for name, rows in lines.items():
        spark.createDataFrame([(r,) for r in rows], "value string").write.text(str(tmp_path / "in" / name))
    for _ in range(2):
        out = jobs.import_requests(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        rows = spark.read.parquet(out["requests"]).withColumn("received_at", F.unix_micros("received_at") % 1_000_000)
        assert sorted(map(tuple, rows.select("seq", "kind", "received_at", "book_id", "body").collect())) == [
            (1, "book", 678901, None, '{"a": 1,\r\n é'), (2, "book", 678901, None, ""), (4, "review", 678901, None, None),
            (5, "patch", 678901, 7, " ")]
        assert sorted(map(tuple, spark.read.parquet(out["unreadable"]).collect())) == [
            ("book_requests", lines["book_requests"][3]), ("review_requests", "<html>")]
