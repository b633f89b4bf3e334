"""Quality, fingerprints, near duplicates, mixing and personal data on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookshelf.llm import chunking, mixing, privacy, quality, simhash
from bookshelf.llm.neighbours import map_with_next
from bookshelf.operators.components import connected_components


def test_quality_is_learned_and_held_out_texts_are_judged(spark, odd_docs, no_docs):
    rng = np.random.default_rng(1)
    words = np.array("river stone light garden window paper morning quiet green letter".split())

    def text(good):
        some = rng.choice(words, 60)
        return " ".join(some) if good else " ".join(f"{w.upper()}!!" for w in some)

    rows = [(text(i % 2), i % 2) for i in range(600)] + [(None, 1), ("x", None)]
    model = quality.fit_classifier(spark.createDataFrame(rows, "text string, label int"))
    new = spark.createDataFrame([(text(i % 2), i % 2) for i in range(100)], "text string, label int")
    scored = new.select("label", quality.quality_score(F.col("text"), model).alias("p")).collect()
    assert sum((r.p >= 0.5) == bool(r.label) for r in scored) >= 97
    kept = quality.drop_low_quality(odd_docs, model, 0.0)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    empty = quality.fit_classifier(new.limit(0))
    assert quality.drop_low_quality(no_docs, empty, 0.5).count() == 0


def test_labelled_texts_are_a_bounded_sample(spark, odd_docs, tmp_path):
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)] + [(1, 1), (None, 1), (2, None)], "doc_id long, label int")
    every = odd_docs.where("doc_id < 4").select("text", (F.col("doc_id") % 2).cast("int"))
    for name, documents in (("all", 10), ("some", 1)):
        quality.store_labelled_texts(odd_docs, labels, str(tmp_path / name), documents)
    stored = spark.read.parquet(str(tmp_path / "all"))
    assert sorted(map(str, stored.collect())) == sorted(map(str, every.toDF("text", "label").collect()))
    assert spark.read.parquet(str(tmp_path / "some")).count() <= stored.count()


def test_fingerprints_find_shared_halves():
    rng = np.random.default_rng(2)
    a, b = ("".join(rng.choice(list("abcdefgh "), 20_000)) for _ in range(2))
    own = chunking.fingerprint(a)
    assert chunking.containment(own, chunking.fingerprint(a[:10_000] + b[:10_000])) == pytest.approx(0.5, abs=0.03)
    assert chunking.containment(own, chunking.fingerprint("inserted " + a)) > 0.95
    assert chunking.containment(own, chunking.fingerprint(b)) < 0.01
    assert chunking.containment({}, {}) == 1 and chunking.containment({}, own) == 0


def test_each_row_meets_the_one_after_it(odd_docs, no_docs):
    schema = "doc_id long, text string, following string"
    rows = map_with_next(odd_docs, lambda i, t, n: (i, t, n), schema).collect()
    ids = sorted((r.doc_id for r in odd_docs.collect()), key=lambda i: -1 if i is None else i, reverse=True)
    assert sorted(r.text for r in rows) == sorted(r.following for r in rows) == sorted(
        r.text or "" for r in odd_docs.collect())
    assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in rows)
    assert next(r for r in rows if r.doc_id == 3).following == ""
    assert next(r for r in rows if r.doc_id is None).following.startswith("word")
    assert map_with_next(no_docs, lambda i, t, n: (i, t, n), schema).count() == 0


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs, tmp_path):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 64, 60, np.uint64)
    prints = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))
              for c in centres for _ in range(12)]
    group = list(range(len(prints)))
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    assert {r.doc_id: r.component_id for r in simhash.duplicate_groups(table, 4).collect()} == dict(enumerate(group))
    distinct = table.select("fingerprint").distinct()
    whole, tiled = ({r.node: r.component for r in connected_components(simhash.fingerprint_links(
        distinct, 4, shard_rows=n)).collect()} for n in (2_048, 3))
    assert tiled == whole

    kept = simhash.drop_near_duplicates(odd_docs, str(tmp_path / "a"), 4, 4)
    assert kept.columns == odd_docs.columns
    # Equal texts leave the lower id; texts without words are alike; "x" is there twice.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 5, 5, 7, 9]
    assert simhash.drop_near_duplicates(no_docs, str(tmp_path / "b"), 4, 4).count() == 0


def test_small_sources_are_repeated_and_nothing_is_lost(spark, odd_docs, no_docs):
    rows = [(i, "one two three", "large" if i % 10 else "small") for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, mixing.count_words, 1.0, 2.5)
    counts = {r.source: (r.n, r.ids) for r in mixed.groupBy("doc.source").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("doc.doc_id").alias("ids")).collect()}
    assert counts["large"] == (1800, 1800)
    assert counts["small"][1] == 200 and counts["small"][0] == pytest.approx(500, abs=3)
    odd = mixing.mix_sources(odd_docs, mixing.count_words, 0.9, 3.0).select("doc.*")
    assert odd.columns == odd_docs.columns and odd.select("row").distinct().count() == odd_docs.count()
    assert mixing.mix_sources(no_docs, mixing.count_words, 0.9, 3.0).count() == 0


def test_personal_data_and_the_names_beside_it_are_hidden(spark, odd_docs, no_docs):
    # Made-up people and addresses: the name stands only beside its address, other words anywhere.
    rows = [(i, f"note {chr(97 + i) * 4} was sent by Wilhelmina, w.m@example.org for today and card 4111 1111 1111 1111.")
            for i in range(6)] + [(i, "a note was sent for today and sent by others today, today note card") for i in range(6, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert clean[0] == "note aaaa was sent by [TERM], [EMAIL] for today and card [CARD]."
    assert all(clean[i] == text for i, text in rows[6:])
    assert sorted(str(r) for r in privacy.sanitise(odd_docs).collect()) == sorted(str(r) for r in odd_docs.collect())
    assert privacy.sanitise(no_docs).count() == 0


def test_a_revealing_name_is_hidden_wherever_it_stands(spark):
    # Made-up people and addresses: the name also stands further down, and in a text without the address.
    rows = [(i, f"{chr(97 + i) * 4} was sent by Wilhelmina, w.m@example.org for us. {'It was a long day for us. ' * 4}"
                f"So said WILHELMINA's friend.") for i in range(6)]
    rows += [(6, "\"Wilhelmina\" was here, not Wilhelminas")] + [
        (i, f"{i} it was sent by a friend for us, a long day so said") for i in range(7, 40)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == rows[0][1].replace("Wilhelmina", "[TERM]").replace("WILHELMINA", "[TERM]") \
        .replace("w.m@example.org", "[EMAIL]")
    assert clean[6] == "\"[TERM]\" was here, not Wilhelminas"
    assert all(clean[i] == text for i, text in rows[7:])


def test_a_name_far_from_its_address_in_two_texts_is_hidden(spark):
    # Made-up people and addresses; the address always has the same surroundings.
    far = "It was a long day for us. " * 20
    rows = [(i, f"Ottokar wrote {word}. {far}Mail to o.k@example.org for us.") for i, word in enumerate(["this", "that"])]
    rows += [(i, f"{i} wrote this, that was a long day for us. Mail it to us") for i in range(2, 20)]
    # Copies of one text are no evidence.
    rows += [(i, "Kunigunde wrote this. Mail to k.g@example.org") for i in range(20, 24)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == f"[TERM] wrote this. {far}Mail to [EMAIL] for us."
    assert clean[20] == "Kunigunde wrote this. Mail to [EMAIL]"
    assert all(clean[i] == text for i, text in rows[2:20])


def test_a_tiny_source_does_not_hold_back_the_others(spark):
    rows = [(i, "one two three", "large" if i < 10_000 else "middle" if i < 11_000 else "tiny") for i in range(11_001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, mixing.count_words, 1.0, 4.0)
    assert {r.source: r["count"] for r in mixed.groupBy("doc.source").count().collect()} == \
        {"large": 10_000, "middle": 4_000, "tiny": 4}


def test_every_part_of_the_order_has_the_same_mix(spark):
    sizes = {"large": 9_000, "middle": 3_000, "small": 700}
    rows = [(i, f"text {source} {i}", source) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [r.doc.source for r in mixing.mix_sources(docs, mixing.count_words, 0.9, 4.0).orderBy("place").collect()]
    assert order.count("small") > 1.5 * sizes["small"]
    tenth = len(order) / 10
    for i in range(10):
        part = order[round(i * tenth):round((i + 1) * tenth)]
        for source in sizes:
            assert abs(part.count(source) / len(part) - order.count(source) / len(order)) < 0.04
