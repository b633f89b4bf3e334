"""Cheapest repair of damaged conversations, by a Viterbi search that runs in parallel.

A sound conversation may open with the system; after that, user and assistant take turns and the
assistant has the last word. Rows can be kept, given to the other speaker, deleted or inserted, each
at a cost. Viterbi's algorithm finds the cheapest edits from the back: for every row, what the rest
costs from each *state*, which says who has to speak next.

A long conversation is cut into chunks that are solved at the same time. Only the last chunk knows
the costs behind it, so the others start from a guess. Costs that are all off by the same amount lead
to the same edits, and after some rows most guesses come to that. Fix-up passes solve those chunks
again whose guess proves wrong, until all fit together. Then each chunk is traced forward for every
state it could begin in, and the chunks are strung together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookshelf.llm.stored import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order that decides ties
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF = 1  # more for a row that stays though its text breaks off
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States: 0 at the start, 1 after the system, 2 after the user, 3 after the assistant.
SPEAKER = {0: "u", 1: "u", 2: "a", 3: "u"}  # who may be inserted or put in a row's place
AFTER = {"s": 1, "u": 2, "a": 3}
ENDS = (0, 4, 2, 0)  # what a conversation still costs if its rows end in each state
NAMES = {"u": "user", "a": "assistant"}

# A row as one number: its speaker, and whether it is cut off or has to go.
SPEAKERS = "sua?"
IS_CUT_OFF, MUST_GO = 4, 8

_KEY = ["conv_id", "has_turn", "at", "role", "digest", "check"]


def _edits(code: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of the edits that a row allows in a state, without insertions."""
    found = [(DELETE, COSTS[DELETE], state)]
    if not code & MUST_GO:
        more, own = CUT_OFF * bool(code & IS_CUT_OFF), SPEAKERS[code & 3]
        if own == SPEAKER[state] or own == "s" and state == 0:
            found.append((KEEP, COSTS[KEEP] + more, AFTER[own]))
        found.append((REROLE, COSTS[REROLE] + more, AFTER[SPEAKER[state]]))
    return found


@lru_cache(maxsize=None)  # vectors differ from each other by little, so there are few of them
def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost of the rest from each state before a row, given the costs after it, less their minimum."""
    costs = [min(cost + after[to] for _, cost, to in _edits(code, state)) for state in range(4)]
    for _ in range(2):  # two insertions in a row are the most that can help
        costs = [min(own, COSTS[INSERT] + costs[AFTER[SPEAKER[state]]]) for state, own in enumerate(costs)]
    return _level(costs)


def _level(costs) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def _step(code: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first of the cheapest edits at a row in alphabetical order, with insertions before it, and the next state."""
    costs = [min(cost + after[to] for _, cost, to in _edits(code, s)) for s in range(4)]
    for _ in range(2):
        costs = [min(own, COSTS[INSERT] + costs[AFTER[SPEAKER[s]]]) for s, own in enumerate(costs)]
    letters = ""
    while True:
        options = [(edit, to) for edit, cost, to in _edits(code, state) if cost + after[to] == costs[state]]
        if COSTS[INSERT] + costs[AFTER[SPEAKER[state]]] == costs[state]:
            options.append((INSERT, AFTER[SPEAKER[state]]))
        edit, state = min(options)
        letters += edit
        if edit != INSERT:
            return letters, state


def first_costs(codes: bytes, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before the first of some rows, given those after the last, less their minimum."""
    for code in reversed(codes):
        after = _before(code, after)
    return after


def trace(codes: bytes, after: tuple[int, ...], state: int, is_last: bool) -> tuple[list[str], int]:
    """The edits at each row, from a state on, and the state behind them; after the last, what is inserted there."""
    costs = [after]
    for code in reversed(codes[1:]):
        costs.append(_before(code, costs[-1]))
    found = []
    for code, behind in zip(codes, reversed(costs)):
        letters, state = _step(code, behind, state)
        found.append(letters)
    if is_last:
        found.append(INSERT * (ENDS[state] // COSTS[INSERT]))
        state = 3 if found[-1] else state
    return found, state


def _ordered(rows: DataFrame) -> DataFrame:
    """Stored rows without their texts, each with ``place``, which rises through every conversation.

    They are cut into ranges, which may end within a conversation, even among copies of a row.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.rtrim(text, F.lit(WHITE_SPACE))
    role = F.coalesce("role", F.lit(""))
    speaker = F.instr(F.lit(SPEAKERS[:3]), F.substring(role, 1, 1))
    code = F.when((speaker == 0) | (role == ""), 3).otherwise(speaker - 1) \
        + F.when(trimmed == "", MUST_GO).when(F.substring(trimmed, -1, 1).isin(*".!?"), 0).otherwise(IS_CUT_OFF)
    order = [*_KEY, "copy"]
    return stored(rows.where(F.col("conv_id").isNotNull()).select(*_key(), code.cast("int").alias("code"),
                                                                  F.monotonically_increasing_id().alias("copy"))
                  .repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
                  .withColumn("place", F.monotonically_increasing_id()), "conversation-rows")


def _key() -> list[Column]:
    """What tells a row from all that aren't copies of it; rows are ordered by these columns."""
    text = F.coalesce("text", F.lit(""))
    return [F.col("conv_id"), F.col("turn").isNotNull().alias("has_turn"),
            F.coalesce(F.col("turn").cast("long"), F.lit(0).cast("long")).alias("at"),
            F.coalesce("role", F.lit("")).alias("role"), F.xxhash64(text).alias("digest"),
            F.xxhash64(F.lit(1), text).alias("check")]


PARTS = ("conv_id long, chunk long, place long, codes binary, blank long, duplicate long, truncated long, illegal long, "
         "turns long, first_turn long, last_turn long, first_speaker string, last_speaker string")


def _parts(ordered: DataFrame, chunk_bits: int) -> DataFrame:
    """Stored parts of conversations, one for each chunk that has any of their rows."""
    same = ["conv_id", "role", "digest", "check"]
    first = ordered.groupBy(*same).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    rows = ordered.join(first, "place", "left").select(
        "conv_id", "place", F.shiftright("place", chunk_bits).alias("chunk"), F.when(F.col("has_turn"), F.col("at")).alias("turn"),
        "code", F.col("is_first").isNull().alias("again"))

    def gather(group: pa.Table) -> pa.Table:
        group = group.take(pc.sort_indices(group, [("place", "ascending")]))
        conv, code = group.column("conv_id").to_numpy(), group.column("code").to_numpy()
        again, turns = group.column("again").to_numpy(), group.column("turn").to_pylist()
        fault = np.select([code & MUST_GO > 0, again, code & IS_CUT_OFF > 0], [1, 2, 3])
        code = np.where(again, code & 3 | MUST_GO, code).astype(np.uint8)
        places, out = group.column("place"), []
        cuts = [0, *(np.flatnonzero(conv[1:] != conv[:-1]) + 1).tolist(), len(conv)]
        for i, j in zip(cuts, cuts[1:]):
            speakers = "".join(SPEAKERS[c & 3] for c in code[i:j].tolist())
            own = [t for t in turns[i:j] if t is not None]
            out.append({
                "conv_id": conv[i], "chunk": group.column("chunk")[0].as_py(), "place": places[i].as_py(),
                "codes": code[i:j].tobytes(), **{name: int((fault[i:j] == k).sum()) for k, name in
                                                 enumerate(("blank", "duplicate", "truncated"), 1)},
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:])),
                "turns": len(set(own)), "first_turn": own[0] if own else None, "last_turn": own[-1] if own else None,
                "first_speaker": speakers[0], "last_speaker": speakers[-1]})
        return pa.Table.from_pylist(out, schema)

    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind])
                        for name, kind in (column.split() for column in PARTS.split(", "))])
    return stored(rows.groupBy("chunk").applyInArrow(gather, PARTS), "conversation-parts")


def _linked(parts: DataFrame) -> DataFrame:
    """Parts with what they need to know of their neighbours: ``next_chunk``, and totals that no border spoils."""
    order = Window.partitionBy("conv_id").orderBy("chunk")
    pair = F.concat(F.lag("last_speaker").over(order), "first_speaker")
    # Null turns come first, so a part without turns has none before it.
    shared = F.coalesce((F.lag("last_turn").over(order) == F.col("first_turn")).cast("long"), F.lit(0))
    split = F.coalesce((~pair.isin("su", "ua", "au")).cast("long"), F.lit(0))
    return parts.withColumn("next_chunk", F.lead("chunk").over(order)) \
        .withColumn("is_whole", F.col("next_chunk").isNull() & F.lag("chunk").over(order).isNull()) \
        .withColumn("illegal", F.col("illegal") + split).withColumn("turns", F.col("turns") - shared)


def _solve(parts: DataFrame) -> DataFrame:
    """``parts`` with ``first``, the costs before their rows, given ``after``, those behind them."""
    @F.arrow_udf("array<int>")
    def solve(codes: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array([first_costs(c.as_py(), tuple(a.as_py())) for c, a in zip(codes, after)], pa.list_(pa.int32()))

    return parts.withColumn("first", solve("codes", "after"))


def _fit_chunks(parts: DataFrame) -> DataFrame:
    """Parts of cut conversations with ``after``, the costs behind them, right but for a constant."""
    ends = F.array(*map(F.lit, ENDS))
    guess = F.when(F.col("next_chunk").isNull(), ends).otherwise(F.array(*[F.lit(0)] * 4))
    solved = stored(_solve(parts.withColumn("after", guess)), "chunk-costs")
    while True:
        behind = solved.select("conv_id", F.col("chunk").alias("next_chunk"), F.col("first").alias("true_after"))
        checked = stored(solved.join(behind, ["conv_id", "next_chunk"], "left")
                         .withColumn("is_off", F.coalesce(F.col("true_after") != F.col("after"), F.lit(False))), "chunk-checks")
        off = checked.where("is_off").withColumn("after", F.col("true_after"))
        if off.isEmpty():
            return solved.drop("first")
        solved = stored(checked.where("NOT is_off").select(*solved.columns).unionByName(
            _solve(off.select(*[c for c in solved.columns if c != "first"]))), "chunk-costs")


def _entries(parts: DataFrame) -> DataFrame:
    """(conv_id, chunk, state): the state in which the rows of each part of a cut conversation begin."""
    @F.arrow_udf("array<int>")
    def exits(codes: pa.Array, after: pa.Array, is_last: pa.Array) -> pa.Array:
        return pa.array([[trace(c.as_py(), tuple(a.as_py()), state, last.as_py())[1] for state in range(4)]
                         for c, a, last in zip(codes, after, is_last)], pa.list_(pa.int32()))

    def string_together(group: pa.Table) -> pa.Table:
        group = group.take(pc.sort_indices(group, [("chunk", "ascending")]))
        state, found = 0, []
        for leads_to in group.column("exits").to_pylist():
            found.append(state)
            state = leads_to[state]
        return group.select(["conv_id", "chunk"]).append_column("state", pa.array(found, pa.int32()))

    # A conversation has one small row here for each chunk of its rows.
    return parts.select("conv_id", "chunk", exits("codes", "after", F.col("next_chunk").isNull()).alias("exits")) \
        .groupBy("conv_id").applyInArrow(string_together, "conv_id long, chunk long, state int")


def _traced(parts: DataFrame) -> DataFrame:
    """Stored parts with their edits: ``audit``, and an entry in ``kept`` for each message that they leave.

    An entry has the place it stands at, its number there, and its role where that is new.
    """
    def edit(batches):
        for batch in batches:
            out = []
            for place, codes, after, state, is_last in zip(*(batch.column(c).to_pylist() for c in (
                    "place", "codes", "after", "state", "is_last"))):
                found, _ = trace(codes, tuple(after), state, is_last)
                kept = []
                for n, letters in enumerate(found):
                    for number, letter in enumerate(letters):
                        if letter != DELETE:
                            own = SPEAKERS[codes[n] & 3] if letter == KEEP else SPEAKER[state]
                            # What is inserted behind the last row stands at its place too.
                            at, number = (place + n, number) if n < len(codes) else (place + n - 1, 1_000 + number)
                            kept.append({"place": at, "number": number, "role": None if letter == KEEP else NAMES[own],
                                         "is_new": letter == INSERT})
                            state = AFTER[own]
                cut_off = sum(bool(code & IS_CUT_OFF) for code, letters in zip(codes, found) if letters[-1] != DELETE)
                out.append(("".join(found), sum(map(COSTS.get, "".join(found))) + CUT_OFF * cut_off, kept))
            audits, costs, messages = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("chunk"), pa.array(audits, pa.string()), pa.array(costs, pa.int64()),
                 pa.array(messages, pa.list_(pa.struct([("place", pa.int64()), ("number", pa.int32()), ("role", pa.string()),
                                                        ("is_new", pa.bool_())])))],
                names=["conv_id", "chunk", "audit", "cost", "kept"])

    return stored(parts.select("conv_id", "chunk", "place", "codes", "after", "state", F.col("next_chunk").isNull().alias("is_last"))
                  .mapInArrow(edit, "conv_id long, chunk long, audit string, cost long, "
                                    "kept array<struct<place:long,number:int,role:string,is_new:boolean>>"), "conversation-edits")


def repair(rows: DataFrame, chunk_bits: int = 16) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of ``rows`` (conv_id, turn, role, text), and its messages after the repair.

    A row is at fault if it is blank, repeats the role and text of an earlier one, or breaks off before
    a full stop, question or exclamation mark; the first of these counts. Blank and repeated rows have to
    go. Of edits that cost the same, those first in alphabetical order are made.

    The report has conv_id, gaps (missing turns), blank, duplicate, truncated, illegal (neighbours who
    can't follow each other), cost and audit (the edits' initials in order). The messages have conv_id,
    place and number (their order), role and text, which is empty in inserted ones.

    Rows are taken by turn, those without one first, then by role and a hash of their text. A null or
    empty role is no speaker, and a null text is empty. Rows without conv_id are left out. Other columns
    are ignored, and an empty table gives two empty ones. Chunks have at most ``2 ** chunk_bits`` rows.
    """
    ordered = _ordered(rows)
    parts = stored(_linked(_parts(ordered, chunk_bits)), "linked-parts")
    whole = parts.where("is_whole").withColumn("after", F.array(*map(F.lit, ENDS))).withColumn("state", F.lit(0))
    cut = parts.where("NOT is_whole")
    if not cut.isEmpty():
        fitted = _fit_chunks(cut)
        whole = whole.unionByName(fitted.join(_entries(fitted), ["conv_id", "chunk"]))
    traced = _traced(whole)

    counts = parts.groupBy("conv_id").agg(
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
    edits = traced.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("chunk", "audit"))), lambda part: part["audit"]), "").alias("audit"))

    kept = traced.select("conv_id", F.explode("kept").alias("kept")).select("conv_id", "kept.*")
    texts = rows.select(*_key(), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(_KEY)
    old = kept.where("NOT is_new").withColumnRenamed("role", "new_role").drop("conv_id") \
        .join(ordered.select("place", *_KEY), "place").join(texts, _KEY) \
        .select("conv_id", "place", "number", F.coalesce("new_role", "role").alias("role"), "text")
    new = kept.where("is_new").select("conv_id", "place", "number", "role", F.lit("").alias("text"))
    return counts.join(edits, "conv_id"), old.unionByName(new)
