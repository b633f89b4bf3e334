"""Exact vector search against sorting all scores, and the URL filter on made-up hosts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookshelf.llm import nearest, urls


def test_search_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(300, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (900, None), (901, [float("nan")] * 8),
                                                      (902, [None] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = nearest.top_k(nearest.whole_vectors(table, "vec_id", "v", 4), F.col("vec_id") % 50 == 0, 5, block_rows=70)
    whole = np.floor(4 * x).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert nearest.top_k(nearest.whole_vectors(table.limit(0), "vec_id", "v", 4), F.lit(True), 5).count() == 0


def test_copies_of_queries_are_not_broadcast(spark, capsys):
    table = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.col("id") % 5).alias("v"))
    found = nearest.top_k(nearest.whole_vectors(table, "vec_id", "v", 1), F.col("vec_id") % 2 == 0, 3, block_rows=20)
    assert len(found.collect()) == 300
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rules_come_first_and_words_decide_the_rest(spark):
    hosts = ["freecasino.example.com", "casinogames.example.com", "greengarden.example.org", "gardennews.example.org"]
    rows = [(i, f"http://{hosts[i % 4]}/{'win' if i % 4 < 2 else 'read'}/{i}?q#f") for i in range(80)]
    rows += [(100, "https://A.Net/x"), (101, None), (102, "no scheme"), (103, "http://net"), (104, "http://freegames.test/win/1")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    words = spark.createDataFrame([(w, 50) for w in "free casino games green garden news".split()], "word string, n long")
    split = urls.host_words(pages.select(urls.host_of(F.col("url")).alias("host")), words, ["casino"]).cache()
    assert {r.host: r.words for r in split.collect()}["freecasino.example.com"][:2] == ["free", "casino"]
    rules = [urls.Rule("net", "/", urls.BLOCK), urls.Rule("example.org", "/read/2", urls.BLOCK)]
    found = {r.page_id: r for r in urls.judge_urls(pages, split, rules, ["casino"]).collect()}
    assert len(found) == len(rows)
    assert found[0].verdict == found[1].verdict == found[104].verdict == "block"
    assert found[3].verdict == "allow" and (found[22].rule, found[22].verdict) == ("example.org/read/2", "block")
    assert (found[100].host, found[100].path, found[100].rule) == ("a.net", "/x", "net/")
    assert (found[101].host, found[101].path, found[103].rule) == ("", "", None) and found[102].host == ""


def test_unlisted_bad_words_are_learned_from_page_texts(spark):
    # Made-up pages: no host has a listed word, and "zocker" is bad only by what some of its pages say.
    bad, good = "casino poker jackpot " + "play here " * 30, "flowers and trees grow here " * 20
    rows = [(i, f"http://zocker{i}.test/page", bad if i < 10 else "") for i in range(40)]
    rows += [(i, f"http://garden{i}.test/page", good if i < 90 else "") for i in range(40, 140)]
    rows += [(200, "http://zocker.example/", ""), (201, "http://garden.example/", "one report on a casino")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    terms = ["casino", "jackpot", "poker"]
    labelled = pages.withColumn("said", urls.text_label(F.col("html"), terms))
    said = {r.page_id: r.said for r in labelled.collect()}
    assert (said[0], said[40], said[20], said[201]) == (True, False, None, None)
    words = spark.createDataFrame([("zocker", 50), ("garden", 50)], "word string, n long")
    split = urls.host_words(pages.select(urls.host_of(F.col("url")).alias("host")), words, terms).cache()
    found = {r.page_id: r.verdict for r in urls.judge_urls(labelled, split, [], terms, "said").collect()}
    assert {found[i] for i in [*range(40), 200]} == {"block"}
    assert {found[i] for i in [*range(40, 140), 201]} == {"allow"}


def test_a_vector_too_large_to_score_is_an_error(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [70_000.0, 0.0])], "vec_id long, v array<double>")
    assert nearest.whole_vectors(table, "vec_id", "v", 128).count() == 2
    with pytest.raises(Exception, match="65536 or more in size"):
        nearest.whole_vectors(table, "vec_id", "v", 256).collect()
