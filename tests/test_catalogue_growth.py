"""New books from listed works, and topics as shelves for all books."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

import brute
from bookshelf.operators import gaps, topics
from bookshelf.operators.models import GENRES
from bookshelf.plans import jobs, queries
from bookshelf.schemas import BOOKS, RESPONSES
from test_suggestions import _norm

COLUMNS = ("book_id", "title", "author", "summary", "genre")


def _filled(books, responses):
    latest = {}
    for r in responses:
        if r["name"] not in latest or r["fetched_at"] > latest[r["name"]]["fetched_at"]:
            latest[r["name"]] = r
    stored = {(_norm(b["author"]), _norm(b["title"])) for b in books}
    missing = defaultdict(list)
    for author in {b["author"] for b in books} & set(latest):
        body = latest[author]["body"]
        if brute.known_work(body)[1] != "ok":
            continue
        top = json.loads(body)
        for hit in top.get("docs", ()) if isinstance(top, dict) else ():
            if isinstance(hit, dict) and isinstance(hit.get("title"), str):
                work = _norm(author), _norm(hit["title"])
                if all(work) and work not in stored:
                    missing[work].append((author, hit["title"]))
    largest = max((b["book_id"] for b in books), default=0)
    added = [(largest + i, title, author, "", "")
             for i, (author, title) in enumerate((min(missing[w]) for w in sorted(missing)), 1)]
    return [tuple(b[c] for c in COLUMNS) for b in books] + added, len(added)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_works_become_books_once(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected, added = _filled(brute.rows(base, "books"), brute.rows(base, "work_responses"))
    result = queries.catalogue_gap_fill_job(spark, base)
    assert added and Counter(map(tuple, result.collect())) == Counter(expected)
    responses = spark.read.schema(RESPONSES).parquet(f"{base}/work_responses.parquet")
    assert gaps.missing_works(result, responses).count() == 0


def test_every_hit_with_a_title_counts(spark):
    from datetime import datetime
    books = spark.createDataFrame([(4, "Known", "Ann", None, None), (9, "Other", "ANN", "", "x"), (2, None, None, None, None)], BOOKS)
    old, new = datetime(2024, 1, 1), datetime(2024, 1, 2)
    hits = [{}, {"title": "known "}, None, 3, {"title": None}, {"title": " "}, {"title": "new"}, {"title": "New"}, {"title": "é"}]
    responses = spark.createDataFrame([
        ("Ann", old, '{"docs":[{"title":"Outdated"}]}'), ("Ann", new, json.dumps({"docs": hits})),
        ("ANN", new, '{"docs":[{"title":"NEW"}]}'), ("Bob", new, '{"docs":[{"title":"Of nobody here"}]}')], RESPONSES)
    added = gaps.fill_catalogue_gaps(books, responses).where("book_id > 9").collect()
    assert sorted(map(tuple, added)) == [(10, "NEW", "ANN", "", ""), (11, "é", "Ann", "", "")]
    assert gaps.fill_catalogue_gaps(books.limit(0), responses).collect() == []


def test_topics_match_genres_and_come_out_the_same_again(spark, data_root, work_dir):
    base = os.path.join(data_root, "sf0.01")
    books = {b["book_id"]: b for b in brute.rows(base, "books")}
    outputs = jobs.shelve_by_topic(spark, base, f"{work_dir}/topics")
    shelved = {r.book_id: r.topic for r in spark.read.parquet(outputs["topics"]).collect()}
    assert set(shelved) == {i for i, b in books.items() if any(c.isalnum() for c in b["summary"] or "")}
    assert set(shelved.values()) <= set(range(1, 15))
    names, genres = {g.lower() for g in GENRES}, defaultdict(Counter)
    for book_id, topic in shelved.items():
        genre = (books[book_id]["genre"] or "").strip().lower()
        if genre in names:
            genres[topic][genre] += 1
    assert sum(max(c.values()) for c in genres.values()) >= 0.6 * sum(c.total() for c in genres.values())
    words = spark.read.parquet(outputs["typical_words"]).collect()
    assert Counter(r.topic for r in words) == {t: 10 for t in range(1, 15)}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert {r.book_id: r.topic for r in queries.summary_topics(spark, base).collect()} == shelved
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_summaries_without_common_words_still_get_a_topic(spark):
    books = spark.createDataFrame([(1, None, None, "alone", None), (2, None, None, None, None), (3, None, None, "...", None)], BOOKS)
    vocabulary = topics.summary_vocabulary(books)
    summaries = topics.summary_terms(books, vocabulary)
    model = topics.learn_topics(summaries, vocabulary)
    assert model.count() == 0 and list(map(tuple, topics.assign_topics(summaries, model).collect())) == [(1, 1)]
    assert topics.typical_words(model).collect() == []
