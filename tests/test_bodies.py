"""Request bodies with unusual but valid JSON, with the answers written by hand."""

from __future__ import annotations

import pytest

from bookshelf.functions.answers import known_work_of
from bookshelf.functions.jsonbody import decode_fields
from bookshelf.operators.models import review_score_model
from bookshelf.operators.quality import duplicate_book_clusters
from bookshelf.plans import queries

DEEP = 50_000


@pytest.mark.parametrize("body, valid, long, double", [
    ('{"n": 1e5000}', True, None, None),
    ('{"n": 1e999999999}', True, None, None),
    ('{"n": 1e-999999999}', True, None, 0.0),
    ('{"n": 1e99999999999999999999}', True, None, None),
    ('{"n": 0e99999999999999999999}', True, 0, 0.0),
    ('{"n": 1.50e1}', True, 15, 15.0),
    ('{"n": 9223372036854775808}', True, None, 9223372036854775808.0),
    ('{"n": -9223372036854775808}', True, -9223372036854775808, -9223372036854775808.0),
    ('{"n": "12"}', True, 12, 12.0),
    ('{"n": NaN}', False, None, None),
    ('{"m": ' + "9" * 5000 + ', "n": 3}', True, 3, 3.0),
    ('{"m": ' + "[" * DEEP + "]" * DEEP + ', "n": 3}', True, 3, 3.0),
    ('{"m": ' + '{"a":' * DEEP + "1" + "}" * DEEP + ', "n": 3} ', True, 3, 3.0),
    ('{"m": ' + "[" * DEEP + "]" * (DEEP - 1) + ', "n": 3}', False, None, None),
    ('{"m": ' + "[" * DEEP + "1 2" + "]" * DEEP + ', "n": 3}', False, None, None),
])
def test_numbers_and_nesting(body, valid, long, double):
    found = decode_fields(body, ["n"], ["n"])
    assert (found["valid"], found["n_long"], found["n_double"]) == (valid, long, double)


def test_a_title_that_is_no_string_keeps_its_text():
    assert known_work_of('{"docs": [{"title": 1.0}]}') == ("1.0", "ok")
    assert known_work_of('{"docs": [{"title": {"a": [1.50, null, "b"]}}]}') == ('{"a":[1.50,null,"b"]}', "ok")


def test_a_long_chain_of_books_is_one_cluster(spark):
    # Books 2k and 2k+1 share a title, books 2k+1 and 2k+2 a summary.
    rows = [(i, f"title {i // 2}", "author", f"summary {(i + 1) // 2} " + "x" * 100, "Poetry") for i in range(200)]
    books = spark.createDataFrame(rows, "book_id long, title string, author string, summary string, genre string")
    found = duplicate_book_clusters(books).collect()
    assert len(found) == 200 and {(r.cluster_id, r.cluster_size) for r in found} == {(0, 200)}


def test_scores_are_predicted_when_half_points_are_missing(spark):
    words = {1: "awful boring dull", 2: "weak slow thin", 4: "good lively warm", 5: "superb gripping brilliant"}
    rows = [(i, words[score] + f" n{i % 7}", float(score)) for i in range(1, 200) for score in words]
    reviews = spark.createDataFrame(rows, "book_id long, review_text string, review_score double")
    found = review_score_model(reviews).collect()
    assert found and all(words[int(r.predicted_score)] in r.review_text for r in found)


@pytest.mark.parametrize("query", [queries.scores_as_of, queries.trending_books])
def test_time_limits_reach_the_scan_and_bodies_are_decoded_once(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
    assert any("PushedFilters" in line and "received_at" in line.split("PushedFilters")[1] for line in plan.splitlines())
    assert plan.split("== Initial Plan ==")[0].count("ArrowEvalPython") == 1
