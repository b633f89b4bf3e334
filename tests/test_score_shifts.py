"""Lasting changes of scores against a plain walk over each book's scores."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import brute
from bookshelf import streaming
from bookshelf.operators.shifts import SCORES, score_shifts
from bookshelf.plans import queries


def _walk(scores, n, shift):
    """{(book_id, alert): (changed_at, mean before, mean after)} from sorted (book_id, time, ..., score) rows."""
    own, found = defaultdict(list), {}
    for row in scores:
        own[row[0]].append((row[1], row[-1]))
    for book_id, rows in own.items():
        i, alert = 0, 0
        while i + 2 * n <= len(rows):
            before, after = (sum(s for _, s in rows[j:j + n]) for j in (i, i + n))
            if abs(before - after) >= n * shift:
                alert += 1
                found[book_id, alert] = (rows[i + n][0], pytest.approx(before / n), pytest.approx(after / n))
                i += n
            else:
                i += 1
    return found


def _by_alert(df):
    rows = df.collect()
    found = {(r.book_id, r.alert): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def _scores(base):
    receipts = {r["receipt_id"]: r for r in brute.rows(base, "review_receipts")}
    found = [(r["book_id"], r["received_at"].replace(tzinfo=None), False, i, r["review_score"]) for i, r in receipts.items()]
    for r in brute.distinct(brute.rows(base, "review_requests")):
        status, values = brute.review_status(r["body"])
        if status == "ok":
            found.append((values[0], r["received_at"].replace(tzinfo=None), True, r["seq"], values[2]))
    return sorted(r for r in found if r[0] is not None and r[-1] is not None and 1 <= r[-1] <= 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_equal_a_walk_over_all_scores(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert _by_alert(queries.score_shift_alerts(spark, base)) == _walk(_scores(base), 20, 1)
    expected = _walk(_scores(base), 3, 1.5)
    assert expected and _by_alert(queries.score_shift_alerts(spark, base, n=3, shift=1.5)) == expected


@pytest.mark.parametrize("n, block", [(1, 2), (4, 8), (4, 11), (5, 1_000)])
def test_blocks_of_a_long_history_are_linked(spark, n, block):
    start = datetime(2024, 1, 1)
    rows = [(book, start + timedelta(hours=i // 3), i % 3 == 2, i, float(1 + (i * i // 7 + i // (5 + book)) % 5))
            for book in (1, 2) for i in range(300)]
    rows += [(3, start, False, i, 1.0 + 4 * (i >= 2 * n - 1)) for i in range(2 * n - 1)]
    found = _by_alert(score_shifts(spark.createDataFrame(rows, SCORES), n, 1, block))
    assert found == _walk(sorted(rows), n, 1) and len(found) > 5


def test_no_scores_give_no_alerts(spark):
    assert score_shifts(spark.createDataFrame([], SCORES)).collect() == []


def test_late_reviews_change_earlier_alerts_and_count_once(spark, data_root, tmp_path):
    source, base, out = os.path.join(data_root, "odd"), str(tmp_path / "tables"), str(tmp_path / "out")
    spark.read.parquet(f"{source}/review_receipts.parquet").write.parquet(f"{base}/review_receipts.parquet")
    requests = spark.read.parquet(f"{source}/review_requests.parquet")
    late = F.pmod(F.xxhash64("seq"), F.lit(3)) == 0
    for part in (~late, late, late):  # the last delivery repeats the one before it
        requests.where(part).coalesce(1).write.mode("append").parquet(f"{base}/review_requests.parquet")
        alerts = streaming.score_shift_alerts(streaming.StreamRun(spark, base, out), n=3, shift=1.5)
    assert _by_alert(alerts) == _walk(_scores(source), 3, 1.5)
