"""Repaired conversations against a search through all edits, one conversation at a time.

All messages here are made up for these tests.
"""

from __future__ import annotations

import random
from collections import defaultdict
from functools import lru_cache

import pytest

from bookshelf.llm import conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _cheapest(rows):
    """(cost, audit) of the cheapest edits; ``rows`` has each speaker and whether it is cut off or must go."""
    @lru_cache(maxsize=None)
    def search(i, state, inserted):
        options = [(0, "")] if i == len(rows) and state in ("", "a") else []
        if inserted < 3:
            options += [(2 + cost, "I" + rest) for own in "ua" if (state, own) in NEXT
                        for cost, rest in [search(i, own, inserted + 1)]]
        if i < len(rows):
            speaker, cut_off, must_go = rows[i]
            cost, rest = search(i + 1, state, 0)
            options.append((3 + cost, "D" + rest))
            for own, price, letter in [(speaker, 0, "K"), ("u", 2, "R"), ("a", 2, "R")]:
                if (state, own) in NEXT and not must_go:
                    cost, rest = search(i + 1, own, 0)
                    options.append((price + cut_off + cost, letter + rest))
        return min(options, default=(10 ** 9, ""))

    return search(0, "", 0)


def _report(rows):
    """What one conversation should come to, from (turn, role, text) in order."""
    seen, faults, marks = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, text in rows:
        words = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role or "", text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role or "", text or ""))
        if fault:
            faults[fault] += 1
        marks.append(((role or "?")[0], fault == "truncated", fault in ("blank", "duplicate")))
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit = _cheapest(tuple(marks))
    pairs = [(a[0] + b[0]) not in ("su", "ua", "au") for a, b in zip(marks, marks[1:])]
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **faults, "illegal": sum(pairs),
            "cost": cost, "audit": audit}


def _random_rows():
    # Each turn has one row, or copies of one, so that the order is plain.
    dice, rows = random.Random(5), []
    for conv_id in range(120):
        speaker = "user"
        for turn in range(dice.choice([1, 2, 5, 9, 40])):
            speaker = dice.choice([speaker, speaker, speaker, "system", "tool", None, "user"])
            text = dice.choice(["Yes.", "No.", " \t", None, "and so", "Why? \n", f"line {turn}!", f"line {turn}?"])
            rows += [(conv_id, None if turn == 0 and dice.random() < 0.3 else turn * dice.choice([1, 1, 1, 2]) + 80 * turn,
                      speaker, text)] * dice.choice([1, 1, 1, 1, 2])
            speaker = "assistant" if speaker == "user" else "user"
    return rows


@pytest.mark.parametrize("chunk_bits", [16, 2])
def test_repair_is_the_cheapest(spark, chunk_bits):
    rows = _random_rows()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "conv_id long, turn long, role string, text string, place string, cost int")
    report, messages = conversations.repair(table, chunk_bits)
    by_conversation = defaultdict(list)
    for conv_id, *row in rows:
        by_conversation[conv_id].append(tuple(row))
    got = {r.conv_id: r.asDict() for r in report.collect()}
    assert got.keys() == by_conversation.keys()
    left = defaultdict(list)
    for m in messages.orderBy("conv_id", "place", "number").collect():
        left[m.conv_id].append((m.role, m.text))
    for conv_id, own in by_conversation.items():
        assert got[conv_id] == {"conv_id": conv_id, **_report(own)}, own
        audit, source, at, expected = got[conv_id]["audit"], iter(own), "", []
        for letter in audit:
            row = next(source) if letter != "I" else None
            if letter == "D":
                continue
            role = row[1] if letter == "K" else "assistant" if at == "u" else "user"
            expected.append((role, row[2] if row else ""))
            at = role[0]
        assert left[conv_id] == expected


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    report, messages = conversations.repair(spark.createDataFrame([], schema))
    assert report.isEmpty() and messages.isEmpty()
    long_text = "word " * 100_000 + "."
    rows = [(None, 1, "user", "Lost."), (1, None, None, None), (2, None, "user", long_text), (2, 1, "assistant", long_text)]
    report, messages = conversations.repair(spark.createDataFrame(rows, schema))
    assert {r.conv_id: (r.gaps, r.blank, r.cost, r.audit) for r in report.collect()} == {1: (0, 1, 3, "D"), 2: (0, 0, 0, "KK")}
    assert [(m.role, m.text) for m in messages.orderBy("place").collect()] == [("user", long_text), ("assistant", long_text)]
