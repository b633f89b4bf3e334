"""Held-out accuracy of the two text models on the sample catalogue."""

from __future__ import annotations

import brute
from bookshelf.operators.models import GENRES
from bookshelf.plans import queries


def _held_out(book_id):
    return book_id is not None and book_id % 10 == 0


def test_review_scores_beat_the_mean_by_a_margin(spark, sf001):
    labelled = [r for r in brute.rows(sf001, "reviews") if r["review_text"] is not None
                and r["review_score"] is not None and 1 <= r["review_score"] <= 5]
    train = [r["review_score"] for r in labelled if not _held_out(r["book_id"])]
    test = [r for r in labelled if _held_out(r["book_id"])]
    mean = sum(train) / len(train)
    predicted = {r.review_text: r.predicted_score for r in queries.review_score_model(spark, sf001).collect()}
    assert set(predicted) == {r["review_text"] for r in test}
    assert all(1 <= v <= 5 for v in predicted.values())
    model_error = sum(abs(predicted[r["review_text"]] - r["review_score"]) for r in test)
    mean_error = sum(abs(mean - r["review_score"]) for r in test)
    assert model_error <= 0.85 * mean_error


def test_genre_accuracy_on_held_out_books(spark, sf001):
    names = {g.lower(): g for g in GENRES}
    books = brute.rows(sf001, "books")
    predicted = {r.book_id: r.predicted_genre for r in queries.genre_classifier(spark, sf001).collect()}
    blank = [b["book_id"] for b in books if b["genre"] is None or b["genre"].strip() == ""]
    assert set(blank) <= set(predicted)
    assert set(predicted.values()) <= set(GENRES)
    test = [b for b in books if b["book_id"] % 10 == 0 and (b["genre"] or "").strip().lower() in names]
    correct = sum(predicted[b["book_id"]] == names[b["genre"].strip().lower()] for b in test)
    assert correct >= 0.5 * len(test)
