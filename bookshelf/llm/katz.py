"""Katz backoff language model: Good-Turing discounted counts of n-grams up to any order.

The probability of a word after a context is its discounted count, if the n-gram of both was seen in
training. If not, it is the word's probability after the context without its first word, found in
the same way, times the *backoff weight* of the context, which makes the probabilities after each
context add up to exactly 1. A word's own probability is its discounted count, and what the
discounts leave is the probability of a word never seen.

Texts are read once and stored in *blocks*: some thousand texts as numbers into a list of their
distinct words. A block asks for the corpus count of each distinct n-gram once, however often
it has it. Answers are stored as tables, partitioned by the n-grams' hashes, and go back to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookshelf.llm.exchange import REQUEST, block_words, by_block, mix, pack, requests, unpack, word_blocks
from bookshelf.llm.stored import free_shuffles, stored

GOOD_TURING = 5  # higher counts are not discounted
UNITS = 1_024  # of a count; discounted counts are whole numbers of them, so their sums are exact and small to store
START = xxhash.xxh64_intdigest(b"\n")  # no word is a line break


class _Block:
    """The arrays of one stored block: its tokens by number and by hash, and the text of each."""

    def __init__(self, row: dict):
        self.ids, self.lengths = row["ids"], np.array(row["lengths"])
        self.held = np.array(row["marks"], bool)
        self.tokens = block_words(row)[1][unpack(row["tokens"], "<i4")]
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.trained = (~self.held[self.doc]).astype(np.float64)

    def one_before(self, values: np.ndarray, at_start: object) -> np.ndarray:
        """For each token, the value of the one before it in its text."""
        out = np.roll(values, 1)
        out[self.starts] = at_start
        return out

    def n_grams(self) -> Iterator[tuple[np.ndarray | None, np.ndarray]]:
        """For n = 1, 2 and so on: the keys of each token's context and n-gram. Texts begin with start marks."""
        context, keys, start = None, self.tokens, np.array([START], np.uint64)
        while True:
            yield context, keys
            context = self.one_before(keys, start[0])
            keys, start = mix(context, self.tokens), mix(start, np.array([START], np.uint64))


def _answers(asked: DataFrame, kind: str, columns: int, label: str, only_wanted: bool = False) -> DataFrame:
    """Stored answers (block, bucket, sums, first, counts).

    With ``only_wanted``, the last column of a request says whether its sums are wanted at all.
    ``first`` marks a key in one block only. ``counts`` has, once for each bucket, the number of keys
    with each sum from 1 to ``GOOD_TURING`` + 1, of keys with any, and the total.
    """
    def add(group: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpack(k.as_py(), "<u8"), dtype=np.uint64) for k in group.column("keys")]
        sizes, keys = [len(p) for p in parts], np.concatenate(parts)
        values = np.concatenate([unpack(v.as_py(), kind).reshape(columns, -1).T for v in group.column("values")])
        _, at, which = np.unique(keys, return_index=True, return_inverse=True)
        sums = np.column_stack([np.bincount(which, values[:, c]) for c in range(columns)])
        first = np.zeros(len(keys), np.uint8)
        first[at] = 1
        own = sums[:, 0]
        counts = [float((own == r).sum()) for r in range(1, GOOD_TURING + 2)] + [float((own > 0).sum()), own.sum()]
        cuts, back = np.cumsum(sizes)[:-1], sums.astype(kind)[which]
        if only_wanted:
            back[values[:, -1] == 0] = 0
        return pa.table({"block": group.column("block"), "bucket": group.column("bucket"),
                         "sums": [pack(s.ravel("F")) for s in np.split(back, cuts)],
                         "first": [pack(f) for f in np.split(first, cuts)],
                         "counts": pa.array([counts] + [None] * (len(sizes) - 1), pa.list_(pa.float64()))})

    return free_shuffles(stored(asked.groupBy("bucket").applyInArrow(
        add, "block long, bucket long, sums binary, first binary, counts array<double>"), label))


def _read(answers: list[dict], kind: str, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """The sums and first marks of a block's keys, in ascending order of the keys."""
    return (np.concatenate([unpack(a["sums"], kind).reshape(columns, -1).T for a in answers]).astype(np.float64),
            np.concatenate([unpack(a["first"], "u1") for a in answers]).astype(bool))


def _counts_of_counts(answers: DataFrame) -> list[float]:
    row = answers.agg(*[F.sum(F.get("counts", F.lit(i))) for i in range(GOOD_TURING + 3)]).first()
    return [n or 0.0 for n in row]


def discounts(counts: list[float]) -> np.ndarray:
    """What is left of each count from 0 to ``GOOD_TURING`` + 1 (the last for all higher ones too).

    ``counts`` has the number of n-grams seen once, twice and so on. The discounts are Good and
    Turing's in Katz's form. Where too few n-grams give one between 0 and 1, half a count is taken off.
    """
    k, left = GOOD_TURING, np.ones(GOOD_TURING + 2)
    n = [0.0, *counts]
    tail = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    for r in range(1, k + 1):
        found = ((r + 1) * n[r + 1] / n[r] / r - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        left[r] = max(1, round((found if 0 < found < 1 else (r - 0.5) / r) * r * UNITS)) / UNITS / r
    return left


def _discounted(count: np.ndarray, left: np.ndarray) -> np.ndarray:
    """What is left of each count, in ``UNITS``."""
    return np.rint(count * left[np.minimum(count, len(left) - 1).astype(np.int64)] * UNITS)


def score_texts(docs: DataFrame, held_out: Column, block_chars: int = 8_000_000,
                bucket_tokens: int = 1_000_000, order: int = 2) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) with a model trained on those not held out.

    ``order`` is the length of the longest n-grams. Words are runs without ASCII white space, with
    A-Z in lower case; each text ends with one end mark, which counts as a token. A null text counts
    as empty. Repeated rows are texts of their own.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (words alone, with half a count added) and score, both log10 of the probability of
    the text. Each context is taken as seen once more than it was, followed by something new, so that
    an unseen continuation is never impossible. An empty table gives an empty result.
    """
    blocks = word_blocks(docs.select("doc_id", "text", held_out), block_chars, lower=True, end_mark=True)
    total = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    bucket_bits = max(1, (total // bucket_tokens).bit_length())

    def ask_counts(n: int):
        def ask(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    block = _Block(row)
                    _, keys = next(islice(block.n_grams(), n - 1, None))
                    keys, which = np.unique(keys, return_inverse=True)
                    counts = [np.bincount(which, weights) for weights in (block.trained, 1 - block.trained)]
                    yield from requests(row["block"], keys, np.column_stack(counts).astype("<i8"), bucket_bits)
        return ask

    counted = [_answers(blocks.mapInArrow(ask_counts(n), REQUEST), "<i8", 2, f"{n}-gram-counts")
               for n in range(1, order + 1)]
    (*word_counts, distinct, trained), *longer = map(_counts_of_counts, counted)
    left = [discounts(word_counts), *(discounts(c[:-2]) for c in longer)]
    # The probability that the word discounts leave for a word never seen.
    seen_mass = trained - sum(r * n * (1 - left[0][r]) for r, n in enumerate(word_counts, 1))
    unseen_word = 1 - seen_mass / (trained + 1)
    texts_trained = blocks.agg(F.sum(F.size(F.filter("marks", lambda h: ~h)))).first()[0] or 0

    def look_up(group: pa.Table) -> pa.Table:
        """Sums for each text as far as this block knows them, and what each context still needs."""
        row = group.to_pylist()[0]
        block = _Block(row)
        size, n_texts = len(block.tokens), len(block.lengths)
        context_count, context_asked = np.full(size, trained), np.ones(size, bool)
        # Contexts with the discounted counts of each continuation's n-gram and of the shorter one.
        known, kept, shorter = [np.array([START], np.uint64)], [np.zeros(1)], [np.zeros(1)]
        backed: list[tuple[np.ndarray, ...]] = []
        for n, (context, keys) in enumerate(islice(block.n_grams(), order), 1):
            _, at, which = np.unique(keys, return_index=True, return_inverse=True)
            sums, first = _read(row[f"counts_{n}"], "<i8", 2)
            count = sums[which, 0]
            seen, discounted = count > 0, _discounted(count, left[n - 1])
            direct = discounted / UNITS / (context_count + 1)
            if n == 1:
                direct = np.where(seen, direct, unseen_word)
                score, n_known = np.log10(direct), np.bincount(block.doc, seen, n_texts)
                base = np.log10((count + 0.5) / (trained + 0.5 * (distinct + 1)))
            else:
                score[seen] = np.log10(direct[seen])
                # Training texts hold no unseen n-gram, so only contexts that stand in held-out texts need a weight.
                mine = at[first & (sums[:, 0] > 0)]
                mine = mine[context_asked[mine]]
                known.append(context[mine])
                kept.append(discounted[mine])
                shorter.append(shorter_discounted[mine])
                # A context never seen has a weight of 1. An n-gram that was seen needs no shorter one.
                backed = [(c, m & ~seen, *k) for c, m, *k in backed] \
                    + [(context, ~seen & (context_count > 0), context_count, shorter_count)]
            shorter_discounted, shorter_count = discounted, context_count
            context_count = block.one_before(count, texts_trained)
            context_asked = block.one_before(sums[which, 1] > 0, True)
        wanted = np.concatenate([np.empty(0, np.uint64), *(c[m] for c, m, *_ in backed)])
        contexts, place = np.unique(np.concatenate([*known, wanted]), return_inverse=True)
        own, asked = np.split(place, [len(place) - len(wanted)])
        needs = np.column_stack([np.bincount(own, np.concatenate(kept), len(contexts)),
                                 np.bincount(own, np.concatenate(shorter), len(contexts)),
                                 np.bincount(asked, minlength=len(contexts)) > 0]).astype("<i8")
        texts = np.concatenate([np.empty(0), *(block.doc[m] for _, m, *_ in backed)])
        times, shorter_times = (np.concatenate([np.empty(0), *(b[i][b[1]] for b in backed)]) for i in (2, 3))
        return pa.table({
            "block": [row["block"]], "ids": pa.array([block.ids], pa.list_(pa.int64())), "held": [block.held.tolist()],
            "lengths": [block.lengths.tolist()], "known": [n_known.tolist()],
            "base": [np.bincount(block.doc, base, n_texts).tolist()],
            "score": [np.bincount(block.doc, score, n_texts).tolist()],
            "texts": [pack(texts.astype("<i4"))], "asked": [pack(asked.astype("<i4"))],
            "seen": [pack(times.astype("<i8"))], "shorter_seen": [pack(shorter_times.astype("<i8"))],
            "contexts": [pack(np.diff(contexts, prepend=np.uint64(0)))], "needs": [pack(needs.ravel("F"))]})

    joined = blocks
    for n, answers in enumerate(counted, 1):
        joined = joined.join(by_block(answers, f"counts_{n}", "sums", "first"), "block")
    looked_up = free_shuffles(stored(joined.groupBy("block").applyInArrow(
        look_up, "block long, ids array<long>, held array<boolean>, lengths array<long>, known array<double>, "
                 "base array<double>, score array<double>, texts binary, asked binary, seen binary, "
                 "shorter_seen binary, contexts binary, needs binary"), "looked-up"))

    def ask_contexts(batches):
        for batch in batches:
            for number, keys, needs in zip(*(c.to_pylist() for c in batch.columns)):
                yield from requests(number, np.cumsum(unpack(keys, "<u8"), dtype=np.uint64),
                                     unpack(needs, "<i8").reshape(3, -1).T, bucket_bits)

    contexts = _answers(looked_up.select("block", "contexts", "needs").mapInArrow(ask_contexts, REQUEST), "<i8", 3,
                        "backoff-weights", only_wanted=True)

    def finish(group: pa.Table) -> pa.Table:
        row = group.to_pylist()[0]
        sums = _read(row["c"], "<i8", 3)[0][unpack(row["asked"], "<i4")] / UNITS
        # The shorter n-grams of all continuations have the same context, so their counts are divided once.
        left_over, shorter_left = (1 - sums[:, i] / (unpack(row[c], "<i8") + 1) for i, c in enumerate(("seen", "shorter_seen")))
        weight = np.log10(left_over / shorter_left)
        n = len(row["ids"])
        return pa.table({
            "doc_id": pa.array(row["ids"], pa.int64()), "held_out": row["held"], "n_tokens": row["lengths"],
            "n_known": pa.array(np.array(row["known"]).astype(np.int64)),
            "train_tokens": pa.array(np.full(n, int(trained))), "base_score": row["base"],
            "score": np.array(row["score"]) + np.bincount(unpack(row["texts"], "<i4"), weight, n)})

    return looked_up.drop("contexts", "needs").join(by_block(contexts, "c", "sums", "first"), "block").groupBy("block").applyInArrow(
        finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                "score double")
