"""The backoff model against a dictionary version of the same formulas."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookshelf.llm import katz


def by_hand(texts, held):
    """Scores of each text, and the probabilities after each context summed over all words."""
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    train = [t for t, h in zip(tokens, held) if not h]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["<s>", *t], t))
    total = sum(words.values())

    def left(counts):
        found = Counter(counts.values())
        return katz.discounts([found[r] for r in range(1, katz.GOOD_TURING + 2)])

    one, two = left(words), left(pairs)

    def kept(n, d):
        return n * d[min(n, len(d) - 1)]

    seen_mass = sum(kept(n, one) for n in words.values())

    def own(w):
        return kept(words[w], one) / (total + 1) if words[w] else 1 - seen_mass / (total + 1)

    def after(u, w):
        context = words[None] if u == "<s>" else words[u]
        if pairs[u, w]:
            return kept(pairs[u, w], two) / (context + 1)
        following = [b for a, b in pairs if a == u]
        free = 1 - sum(kept(pairs[u, b], two) for b in following) / (context + 1)
        return own(w) * free / (1 - sum(map(own, following)))

    sums = [sum(after(u, w) for w in [*words, "never seen"]) for u in ["<s>", *list(words)[:9]] if u]
    base = [sum(math.log10((words[w] + .5) / (total + .5 * (len(words) + 1))) for w in t) for t in tokens]
    return [sum(math.log10(after(u, w)) for u, w in zip(["<s>", *t], t)) for t in tokens], base, sums, total, words


@pytest.mark.parametrize("block_chars", [1, 10_000])
def test_scores_match_a_dictionary_version(spark, block_chars):
    texts = ["the cat sat on the mat", "The cat ran", None, "", "the dog sat on the log the dog", "a b a b a b a",
             "the cat sat on the mat", "zebra on\x85the mat", "the cat ran and ran"]
    held = [False, False, False, False, False, False, False, True, True]
    docs = spark.createDataFrame([(i, t, h, "x") for i, (t, h) in enumerate(zip(texts, held))],
                                 "doc_id long, text string, held boolean, words string")
    rows = katz.score_texts(docs, F.col("held"), block_chars, bucket_tokens=7).orderBy("doc_id").collect()
    scores, base, sums, total, words = by_hand([t and t.replace("\x85", "¤") for t in texts], held)
    assert sums == pytest.approx([1.0] * len(sums))
    assert [r.score for r in rows] == pytest.approx(scores)
    assert [r.base_score for r in rows] == pytest.approx(base)
    assert {r.train_tokens for r in rows} == {total}
    assert rows[7].n_known == 2 and rows[7].n_tokens == 4


def test_an_empty_table_has_no_scores(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert katz.score_texts(docs, F.lit(False)).count() == 0


def by_recursion(texts, held, order):
    """Scores of each text from n-grams up to ``order``, and the sums of the probabilities after some contexts."""
    padded = [["<s>"] * (order - 1) + [*t.split(), None] for t in texts]
    grams = [Counter(tuple(t[i - n + 1:i + 1]) for t, h in zip(padded, held) if not h
                     for i in range(order - 1, len(t))) for n in range(1, order + 1)]
    left = [katz.discounts([list(g.values()).count(r) for r in range(1, katz.GOOD_TURING + 2)]) for g in grams]
    total = sum(grams[0].values())

    def kept(gram):
        n, d = grams[len(gram) - 1][gram], left[len(gram) - 1]
        return n * d[min(n, len(d) - 1)]

    def after(context, word):
        if not context:
            mass = sum(map(kept, grams[0]))
            return kept((word,)) / (total + 1) if grams[0][word,] else 1 - mass / (total + 1)
        following = [g for g in grams[len(context)] if g[:-1] == context]
        times = sum(grams[len(context)][g] for g in following)
        if (*context, word) in following:
            return kept((*context, word)) / (times + 1)
        free = 1 - sum(map(kept, following)) / (times + 1)
        return after(context[1:], word) * free / (1 - sum(after(context[1:], g[-1]) for g in following))

    contexts = {g[:-1] for g in grams[-1]}
    sums = [sum(after(c, w) for w in [*(g[0] for g in grams[0]), "never seen"]) for c in contexts]
    return [sum(math.log10(after(tuple(t[i - order + 1:i]), t[i])) for i in range(order - 1, len(t))) for t in padded], sums


@pytest.mark.parametrize(("order", "block_chars"), [(1, 30), (3, 1), (3, 10_000), (4, 30)])
def test_longer_n_grams_back_off_step_by_step(spark, order, block_chars):
    texts = ["the cat sat on the mat", "the cat ran", "", "the dog sat on the log the dog", "a b a b a b a c",
             "the cat sat on the log", "a zebra sat on the dog", "", "the cat ran and ran"]
    held = [False] * 5 + [True] * 4
    docs = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(zip(texts, held))],
                                 "doc_id long, text string, held boolean")
    rows = katz.score_texts(docs, F.col("held"), block_chars, bucket_tokens=7, order=order).orderBy("doc_id").collect()
    scores, sums = by_recursion(texts, held, order)
    assert sums == pytest.approx([1.0] * len(sums))
    assert [r.score for r in rows] == pytest.approx(scores)
