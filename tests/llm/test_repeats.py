"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import random

import pytest

from bookshelf.llm import repeats


def _expected(rows, window):
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - window + 1):
            key, own = tuple(words[i:i + window]), repeats.NO_ID if doc_id is None else doc_id
            first[key] = min(first.get(key, own), own)
    out = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < (repeats.NO_ID if doc_id is None else doc_id):
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def _texts():
    dice = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    passages = [" ".join(dice.choices(vocabulary, k=n)) for n in (13, 14, 20, 60, 12)]
    rows = []
    for doc_id in range(150):
        parts = [" ".join(dice.choices(vocabulary, k=dice.randint(0, 40)))]
        for _ in range(dice.randint(0, 3)):
            parts += [dice.choice(passages), "\t\n ".join(dice.choices(vocabulary, k=dice.randint(0, 9)))]
        rows.append((doc_id * 7 % 150, " ".join(parts)))
    copies = [(900 + i, rows[i % 3][1]) for i in range(40)]
    same = [(5, "a b " * 40), (6, "b a " * 40), (7, "a b " * 7), (7, "a b " * 7), (8, "a " * 500)]
    odd = [(None, rows[0][1]), (None, rows[0][1]), (2, None), (3, ""), (4, " \n"), (4, "é   " * 30), (1, "é   " * 30)]
    return rows + copies + same + odd


@pytest.mark.parametrize(("block_chars", "common"), [(8_000_000, 4_096), (3_000, 4_096), (3_000, 5)])
def test_words_of_earlier_documents_go(spark, block_chars, common):
    rows = _texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, block string, n_words long")
    found = repeats.remove_repeats(docs, 13, block_chars, shard_words=2_000, common=common)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows, 13)


def test_short_windows_and_an_empty_table(spark):
    rows = [(1, "a b c d e"), (2, "x b c d y"), (3, "b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, repeats.remove_repeats(docs, 3).collect()), key=str) == _expected(rows, 3)
    assert repeats.remove_repeats(docs.limit(0)).isEmpty()


def test_matching_statistics():
    dice = random.Random(1)
    automaton, added = repeats.SuffixAutomaton(), []
    for _ in range(60):
        words = dice.choices("abc", k=dice.randint(0, 12))
        runs = {tuple(t[i:j]) for t in added for i in range(len(t)) for j in range(i, len(t) + 1)} | {()}
        longest = [max(n for n in range(end + 1) if tuple(words[end - n:end]) in runs) for end in range(1, len(words) + 1)]
        assert automaton.matches(words) == longest
        automaton.add(words)
        added.append(words)
