"""The stages from documents to training sequences on small made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_sources_are_stored_in_mixed_order(spark):
    rows = [(i, f"text {i}", "small" if i % 6 == 0 else "large") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places: dict[int, list[int]] = {}
    for n, row in enumerate(corpus_pipeline.balance_sources(spark, docs, "").collect()):
        places.setdefault(row.doc_id, []).append(n)
    twice = [p for p in places.values() if len(p) == 2]
    assert len(places) == 600 and len(twice) > 50
    assert max(first for first, _ in twice) < min(second for _, second in twice)
