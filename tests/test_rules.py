"""Edge cases of the catalogue rules on small tables built here.

The request bodies and captured answers below are made up for the tests; some
are deliberately broken JSON.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bookshelf import schemas
from bookshelf.operators import authors, changes, listing, ordering, quality, requests

T0 = datetime(2024, 1, 1)


def _at(minute):
    return datetime(2024, 1, 1, 0, minute)


def books_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BOOKS)


def reviews_df(spark, rows):
    return spark.createDataFrame(rows, schemas.REVIEWS)


BOOK_BODIES = [
    (1, None, "malformed"),
    (2, "", "malformed"),
    (3, "[1, 2]", "malformed"),
    (4, '{"title": "A", "author": "B"} trailing', "malformed"),
    (5, "{'title': 'A', 'author': 'B'}", "malformed"),
    (6, '{"title": "A"}', "missing_field"),
    (7, '{"Title": "A", "author": "B"}', "missing_field"),
    (8, '{"title": ["A"], "author": "B"}', "bad_value"),
    (9, '{"title": "A", "author": "B", "genre": 3}', "bad_value"),
    (10, '{"title": null, "author": ""}', "ok"),
    (11, '  {"title": "A", "author": "B", "isbn": [1]}  ', "ok"),
    (12, '{"title": "x", "title": "A", "author": "B"}', "ok"),
    (13, '{"title": "\\u00e9t\\u00e9", "author": "B", "summary": null}', "ok"),
    (14, '{"title": "A", "author": "B", "pages": NaN}', "malformed"),
]


def test_book_request_statuses_and_defaults(spark):
    df = spark.createDataFrame([(s, _at(s), b) for s, b, _ in BOOK_BODIES], schemas.BOOK_REQUESTS)
    got = {r.seq: r.status for r in requests.book_request_validation(df).collect()}
    assert got == {s: status for s, _, status in BOOK_BODIES}
    normal = {r.seq: (r.title, r.author, r.summary, r.genre) for r in requests.normalized_books(df).collect()}
    assert normal[10] == (None, "", "", "")
    assert normal[12] == ("A", "B", "", "")
    assert normal[13] == ("été", "B", None, "")


REVIEW_BODIES = [
    (1, '{"book_id": 3, "review_text": "fine", "review_score": 4.5}', "ok", (3, "fine", 4.5)),
    (2, '{"book_id": "12", "review_text": null, "review_score": "4"}', "ok", (12, None, 4.0)),
    (3, '{"book_id": null, "review_text": "x", "review_score": null}', "ok", (None, "x", None)),
    (4, '{"book_id": 1.5, "review_text": "x", "review_score": 3}', "bad_value", None),
    (5, '{"book_id": true, "review_text": "x", "review_score": 3}', "bad_value", None),
    (6, '{"book_id": 1, "review_text": "x", "review_score": "NaN"}', "bad_value", None),
    (7, '{"book_id": 1, "review_text": "x", "review_score": "great"}', "bad_value", None),
    (8, '{"book_id": 1, "review_text": {"a": 1}, "review_score": 3}', "bad_value", None),
    (9, '{"book_id": 1, "review_text": "x"}', "missing_field", None),
    (10, '[{"book_id": 1, "review_text": "x", "review_score": 3}]', "malformed", None),
    (11, '{"book_id": 99999999999999999999, "review_text": "x", "review_score": 3}', "bad_value", None),
    (12, '{"book_id": 1, "review_text": "x", "review_score": 1e999}', "bad_value", None),
    (13, '{"book_id": 1, "review_text": "x", "review_score": " 4"}', "bad_value", None),
    (14, '{"book_id": 7, "review_text": "x", "review_score": 100, "reviewer": "z"}', "ok", (7, "x", 100.0)),
]


def test_review_request_statuses_and_values(spark):
    rows = [(s, _at(s), b) for s, b, _, _ in REVIEW_BODIES]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, schemas.REVIEW_REQUESTS)
    got = {r.seq: r.status for r in requests.review_request_validation(df).collect()}
    assert got == {s: status for s, _, status, _ in REVIEW_BODIES}
    accepted = {r.seq: (r.book_id, r.review_text, r.review_score) for r in requests.accepted_reviews(df).collect()}
    assert accepted == {s: v for s, _, status, v in REVIEW_BODIES if status == "ok"}


def test_patch_statuses_and_column_fold(spark):
    books = books_df(spark, [(1, "t", "a", "s", "g"), (2, "t2", "a2", "s2", "g2")])
    patches = spark.createDataFrame([
        (1, _at(1), 1, '{"title": "new"}'),
        (2, _at(2), 1, '{"summary": null}'),
        (3, _at(0), 1, '{"title": "older but logged late"}'),
        (4, _at(3), 9, '{"title": "x"}'),
        (5, _at(4), 9, "nope"),
        (6, _at(5), 1, "{}"),
        (7, _at(6), 1, '{"book_id": 3}'),
        (8, _at(7), 1, '{" genre": "x"}'),
        (9, _at(8), 1, '{"genre": 5}'),
        (10, _at(9), 2, '{"genre": "G", "author": "A"}'),
        (10, _at(9), 2, '{"genre": "G", "author": "A"}'),
    ], schemas.PATCH_REQUESTS)
    got = {r.seq: r.status for r in requests.patch_request_validation(patches, books).collect()}
    assert got == {1: "ok", 2: "ok", 3: "ok", 4: "not_found", 5: "malformed", 6: "empty_patch",
                   7: "immutable_key", 8: "unknown_field", 9: "bad_value", 10: "ok"}
    result = {r.book_id: tuple(r)[1:] for r in changes.book_patch_job(books, patches).collect()}
    assert result == {1: ("new", "a", None, "g"), 2: ("t2", "A", "s2", "G")}


def test_delete_is_idempotent_and_keeps_reviews(spark):
    books = books_df(spark, [(1, "t", "a", "s", "g"), (2, "u", "b", "s", "g")])
    deletes = spark.createDataFrame([(1, _at(1), 1), (2, _at(2), 1), (3, _at(3), 5)], schemas.DELETE_REQUESTS)
    once = changes.book_delete_job(books, deletes)
    twice = changes.book_delete_job(once, deletes)
    assert [r.book_id for r in once.collect()] == [2] == [r.book_id for r in twice.collect()]
    status = {r.seq: r.status for r in requests.delete_request_status(deletes, books).collect()}
    assert status == {1: "ok", 2: "ok", 3: "not_found"}


def test_scores_keep_repeats_nulls_and_orphans(spark):
    books = books_df(spark, [(1, "one", None, "", None), (2, "two", "b", "s", "g"), (3, "three", "c", "s", "g")])
    reviews = reviews_df(spark, [(1, "x", 4.0), (1, "x", 4.0), (1, "y", 1.0), (2, None, None),
                                 (None, "z", 5.0), (9, "w", 5.0), (1, "v", None)])
    scores = {r.book_id: r.average_score for r in listing.books_with_scores(books, reviews).collect()}
    assert scores == {1: 3.0, 2: None, 3: None}
    top = [(r.rank, r.book_id) for r in listing.top_books(books, reviews, 5).collect()]
    assert top == [(1, 1), (2, 2)]
    orphans = {r.book_id: r.review_count for r in listing.orphan_reviews(reviews, books).collect()}
    assert orphans == {None: 1, 9: 1}
    titles = listing.reviews_with_titles(reviews, books).collect()
    assert len(titles) == reviews.count()


def test_top_books_tie_break_by_id(spark):
    books = books_df(spark, [(i, f"b{i}", "a", "s", "g") for i in range(1, 8)])
    reviews = reviews_df(spark, [(i, "t", 3.0) for i in (7, 2, 5, 1)] + [(4, "t", 5.0)])
    top = [r.book_id for r in listing.top_books(books, reviews, 3).collect()]
    assert top == [4, 1, 2]


def test_number_rows_is_consecutive_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("seq"),
                                     F.lit(T0).alias("received_at")).repartition(13)
    numbered = ordering.number_rows(df, ["received_at", "seq"], name="n", start=101)
    got = {r.seq: r.n for r in numbered.collect()}
    assert got == {s: 101 + s for s in range(5000)}
    again = ordering.number_rows(df.repartition(3), ["received_at", "seq"], name="n", start=101)
    assert {r.seq: r.n for r in again.collect()} == got


def test_top_k_per_group_with_one_hot_group(spark):
    rows = [("hot", i, float(i % 97)) for i in range(3000)] + [("cold", i, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id long, score double")
    order = [F.desc("score"), F.asc("id")]
    got = [(r.g, r.rank, r.id) for r in ordering.top_k_per_group(df, ["g"], order, 4, salt_col="id")
           .orderBy("g", "rank").collect()]
    hot = sorted(rows[:3000], key=lambda r: (-r[2], r[1]))[:4]
    assert got == [("cold", 1, 2), ("cold", 2, 1), ("cold", 3, 0)] + [("hot", i + 1, r[1]) for i, r in enumerate(hot)]


WORK_BODIES = [
    ("a", '{"docs": [{"title": "First"}, {"title": "Second"}]}', "First", "ok"),
    ("b", '{"docs": []}', None, "ok"),
    ("c", '{"numFound": 0}', None, "ok"),
    ("d", '{"docs": [{"key": "/w/1"}]}', "Unknown", "ok"),
    ("e", '{"docs": [{"title": null}]}', None, "ok"),
    ("f", '{"docs": null}', None, "bad_response"),
    ("g", '{"docs": [null]}', None, "bad_response"),
    ("h", "<html>busy</html>", None, "bad_response"),
    ("i", '{"docs": [{"title": 1984}]}', "1984", "ok"),
    ("j", '{"docs": {"0": {"title": "x"}}}', None, "bad_response"),
    ("k", '{"docs": [{"title": "ok"}]', None, "bad_response"),
    ("l", '{"docs": []} trailing', None, "bad_response"),
    ("m", "12", None, "bad_response"),
    ("n", "true", None, "bad_response"),
    ("o", "null", None, "bad_response"),
    ("p", '"abc"', None, "ok"),
    ("q", '"see the docs"', None, "bad_response"),
    ("r", '["docs"]', None, "bad_response"),
    ("s", '[1, null, "a docs list", ["docs"]]', None, "ok"),
    ("t", '{"docs": 0}', None, "bad_response"),
    ("u", '{"docs": false}', None, "bad_response"),
    ("v", '{"docs": "x"}', None, "bad_response"),
    ("w", '{"docs": ""}', None, "ok"),
    ("x", '{"docs": {}}', None, "ok"),
    ("y", '{"docs": [["title"]]}', None, "bad_response"),
    ("z", '[]', None, "ok"),
]

SUMMARY_BODIES = [
    ("a", '{"query": {"pages": {"9": {"title": "A", "extract": "Intro."}, "1": {"extract": "Other"}}}}',
     "Intro.", "ok"),
    ("b", '{"query": {"pages": {"-1": {"missing": ""}}}}', None, "bad_response"),
    ("c", '{"query": {"pages": {}}}', "Summary not found.", "ok"),
    ("d", '{"query": {"pages": {"5": {}}}}', "Summary not found.", "ok"),
    ("e", '{"query": {"pages": {"5": {"extract": null}}}}', None, "ok"),
    ("f", '{"batchcomplete": ""}', None, "bad_response"),
    ("g", '{"query": {"pages": {"5": null}}}', "Summary not found.", "ok"),
    ("h", "", None, "bad_response"),
    ("i", '{"query": {"pages": {"5": {"extract": ""}}}}', "", "ok"),
    *[(f"empty {page}", f'{{"query": {{"pages": {{"5": {page}, "6": {{"extract": "x"}}}}}}}}', "Summary not found.", "ok")
      for page in ("[]", '""', "0", "0.0", "-0", "0e9", "false")],
    *[(f"filled {page}", f'{{"query": {{"pages": {{"5": {page}}}}}}}', None, "bad_response")
      for page in ("[0]", '" "', "1", "-0.5", "true", '{"extracts": ""}')],
    ("j", '{"query": {"pages": []}}', None, "bad_response"),
    ("k", '{"query": []}', None, "bad_response"),
    ("l", '[{"query": {"pages": {}}}]', None, "bad_response"),
]


def _responses(spark, rows):
    return spark.createDataFrame([(n, T0, b) for n, b, _, _ in rows], schemas.RESPONSES)


def test_known_work_cases(spark):
    got = {r.name: (r.known_work, r.status)
           for r in authors.known_work_extraction(_responses(spark, WORK_BODIES)).collect()}
    assert got == {n: (v, s) for n, _, v, s in WORK_BODIES}


def test_summary_cases_keep_document_order(spark):
    got = {r.name: (r.summary, r.status)
           for r in authors.author_summary_extraction(_responses(spark, SUMMARY_BODIES)).collect()}
    assert got == {n: (v, s) for n, _, v, s in SUMMARY_BODIES}


def test_latest_capture_wins_and_lookup_statuses(spark):
    works = spark.createDataFrame([("a", _at(1), '{"docs": [{"title": "Old"}]}'),
                                   ("a", _at(5), '{"docs": [{"title": "New"}]}'),
                                   ("b", _at(1), '{"docs": []}')], schemas.RESPONSES)
    summaries = spark.createDataFrame([("a", _at(2), '{"query": {"pages": {"1": {"extract": "S"}}}}'),
                                       ("b", _at(2), "broken")], schemas.RESPONSES)
    lookups = spark.createDataFrame([(1, T0, "a"), (2, T0, "b"), (3, T0, None), (4, T0, "A"), (5, T0, None)],
                                    schemas.AUTHOR_LOOKUPS)
    got = {r.name: (r.known_work, r.summary, r.status)
           for r in authors.author_info(lookups, works, summaries).collect()}
    assert got == {"a": ("New", "S", "ok"), "b": (None, None, "bad_response"),
                   None: (None, None, "missing_name"), "A": (None, None, "no_response")}


def test_fetch_urls(spark):
    lookups = spark.createDataFrame([(1, T0, "Ursula K. Le Guin"), (2, T0, "A&B #1"), (3, T0, None), (4, T0, "")],
                                    schemas.AUTHOR_LOOKUPS)
    got = {r.name: (r.status, r.work_url, r.summary_url) for r in authors.author_fetch_list(lookups).collect()}
    assert got[None] == ("missing_name", None, None)
    assert got["Ursula K. Le Guin"][1] == "https://openlibrary.org/search.json?author=Ursula+K.+Le+Guin"
    assert got["A&B #1"][1] == "https://openlibrary.org/search.json?author=A&B+#1"
    assert "titles=A%26B+%231&" in got["A&B #1"][2]
    assert got[""][0] == "ok"


def test_normal_form_groups_case_space_and_accents(spark):
    books = books_df(spark, [
        (1, "Café  Tales", "Ann Lee", "", "Fantasy"),
        (2, " café tales", "ANN   LEE ", "", " fantasy"),
        (3, "Other", "Ann Lee", "", None),
        (4, "", "Ann Lee", "", ""),
    ])
    groups = [(r.norm_title, r.norm_author, r.book_ids) for r in quality.duplicate_books(books).collect()]
    assert groups == [("café tales", "ann lee", [1, 2])]
    variants = {r.norm_genre: (r.variants, r.book_count) for r in quality.genre_variants(books).collect()}
    assert variants == {"fantasy": ([" fantasy", "Fantasy"], 2)}
    missing = {r.book_id: r.missing for r in quality.incomplete_books(books).collect()}
    assert missing == {1: ["summary"], 2: ["summary"], 3: ["summary", "genre"], 4: ["title", "summary", "genre"]}


def test_clusters_join_through_shared_summaries(spark):
    long_summary = "A long summary that two different books share word for word. " * 3
    books = books_df(spark, [
        (1, "T", "A", long_summary, "g"),
        (2, "t", "a", "short", "g"),
        (3, "Different", "Other", long_summary.upper(), "g"),
        (4, "Alone", "Nobody", "short", "g"),
    ])
    got = {r.book_id: (r.cluster_id, r.cluster_size) for r in quality.duplicate_book_clusters(books).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


@pytest.mark.parametrize("low,high", [(1.0, 5.0)])
def test_out_of_range_counts_nan(spark, low, high):
    reviews = reviews_df(spark, [(1, "a", float("nan")), (1, "b", 3.0), (1, "c", 6.0), (2, "d", 5.0)])
    got = {r.book_id: (r.bad_reviews, r.total_reviews, r.max_bad_score)
           for r in quality.out_of_range_scores(reviews, low, high).collect()}
    assert got[1][:2] == (2, 3) and list(got) == [1]
