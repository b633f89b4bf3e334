"""Passages that stand in an earlier document, found with suffix automata and cut out.

Every window of some words is judged: if an earlier document has the same words in a row, they go. A
suffix automaton of the earlier texts tells, while a document streams past it, how many of the last
words stand somewhere in them, so each maximal repeated span shows without comparing documents.

One automaton of all texts would outgrow any machine, and sending each document past all of many would
take the square of the corpus. So the texts that can matter are dealt to *shards*. A window's *anchor*
is the run of a few words in it that has the lowest hash; equal windows have equal anchors. Neighbouring
windows with one anchor form a *segment*. Anchors that only one document has prove their segments
new, and these never leave their place. Each of the others goes to the shard of its anchor, where the segments of all
documents pass in order, and what is new there is added to the shard's automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookshelf.llm.exchange import REQUEST, block_words, bucket_cuts, by_block, mix, pack, requests, unpack, word_blocks
from bookshelf.llm.stored import stored

ANCHOR_WORDS = 6
NO_ID = 2 ** 63 - 1


class SuffixAutomaton:
    """All runs of words in the texts added so far."""

    def __init__(self):
        self._next: list[dict] = [{}]
        self._link, self._length = [-1], [0]

    def add(self, words: list) -> None:
        state = 0
        for word in words:
            state = self._extend(state, word)

    def _extend(self, last: int, word) -> int:
        known = self._next[last].get(word)
        if known is not None:
            return known if self._length[known] == self._length[last] + 1 else self._split(last, word, known)
        new = self._new_state({}, self._length[last] + 1, 0)
        while last != -1 and word not in self._next[last]:
            self._next[last][word] = new
            last = self._link[last]
        if last != -1:
            known = self._next[last][word]
            fits = self._length[known] == self._length[last] + 1
            self._link[new] = known if fits else self._split(last, word, known)
        return new

    def _new_state(self, following: dict, length: int, link: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(link)
        return len(self._next) - 1

    def _split(self, last: int, word, known: int) -> int:
        """A state of its own for the shorter runs of ``known``, which now have other ends too."""
        short = self._new_state(dict(self._next[known]), self._length[last] + 1, self._link[known])
        self._link[known] = short
        while last != -1 and self._next[last].get(word) == known:
            self._next[last][word] = short
            last = self._link[last]
        return short

    def matches(self, words: list) -> list[int]:
        """For each word, the length of the longest run ending there that some added text has."""
        following, link, length = self._next, self._link, self._length
        state, size, found = 0, 0, []
        for word in words:
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = following[state].get(word)
            if to is not None:
                state, size = to, size + 1
            found.append(size)
        return found


class _Block:
    """One stored block: its tokens, the text and id of each, and its segments."""

    def __init__(self, row: dict, window: int):
        self.ids, self.lengths, self.window = row["ids"], np.array(row["lengths"], np.int64), window
        self.words, self.hashes = block_words(row)
        self.tokens = unpack(row["tokens"], "<i4")
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.order = np.array([NO_ID if i is None else i for i in self.ids], np.int64)

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The anchor of each segment, and the starts of its first and last window."""
        count = len(self.tokens) - self.window + 1
        if count < 1:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        size = min(ANCHOR_WORDS, self.window)
        hashes = self.hashes[self.tokens]
        runs = hashes[:len(hashes) - size + 1]
        for i in range(1, size):
            runs = mix(runs, hashes[i:len(hashes) - size + 1 + i])
        lowest, at = runs[:count], np.arange(count)
        for i in range(1, self.window - size + 1):
            lower = runs[i:count + i] < lowest
            lowest = np.where(lower, runs[i:count + i], lowest)
            at = np.where(lower, np.arange(i, count + i), at)
        whole = np.flatnonzero(self.doc[:count] == self.doc[self.window - 1:])
        if not len(whole):
            return np.empty(0, np.uint64), whole, whole
        # Windows that cross the end of a text are left out, which always ends a segment.
        ends = np.flatnonzero((at[whole[1:]] != at[whole[:-1]]) | (whole[1:] != whole[:-1] + 1))
        first, last = whole[np.append(0, ends + 1)], whole[np.append(ends, len(whole) - 1)]
        return mix(lowest[first], np.zeros(1, np.uint64)), first, last

    def open_segments(self, answers: list[dict]) -> tuple[dict[bytes, list], np.ndarray]:
        """Segments that other documents may have: the distinct ones, and the places of all.

        A distinct one has its number, key and the lowest id of its documents here; a place, a column of
        the second result, has a number and the starts of its first and last window. Segments of very
        common anchors are taken window by window, each with a key of its own.
        """
        keys, first, last = self.segments()
        known, which = np.unique(keys, return_inverse=True)
        verdict = np.concatenate([np.zeros(0, np.uint8), *(unpack(a["verdicts"], "u1") for a in answers)])[which]
        times = np.where(verdict == 2, last - first + 1, verdict.astype(bool))
        own = np.repeat(np.arange(len(keys)), times)
        split = verdict[own] == 2
        start = first[own] + np.where(split, np.arange(len(own)) - np.repeat(np.cumsum(times) - times, times), 0)
        end = np.where(split, start, last[own])
        data, distinct, numbers = self.tokens.tobytes(), {}, []
        for a, b, key, doc_id, alone in zip(start.tolist(), (end + self.window).tolist(), keys[own].tolist(),
                                            self.order[self.doc[start]].tolist(), split.tolist()):
            content = data[4 * a:4 * b]
            entry = distinct.get(content)
            if entry is None:
                if alone:
                    key = xxhash.xxh64_intdigest(self.hashes[self.tokens[a:b]].tobytes())
                entry = distinct[content] = [len(distinct), key, doc_id]
            elif doc_id < entry[2]:
                entry[2] = doc_id
            numbers.append(entry[0])
        return distinct, np.array([numbers, start, end], np.int64)


def _anchor_verdicts(blocks: DataFrame, window: int, bucket_bits: int, common: int) -> DataFrame:
    """Stored verdicts on each block's anchors: 0 if one document has it, 2 if more than ``common`` have, else 1."""
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row, window)
                keys, first, _ = block.segments()
                order = np.argsort(keys, kind="stable")  # within a key, by document
                own, docs = keys[order], block.doc[first[order]]
                is_new = np.ones(len(own), bool)
                is_new[1:] = (own[1:] != own[:-1]) | (docs[1:] != docs[:-1])
                known, which = np.unique(own, return_inverse=True)
                yield from requests(row["block"], known, np.bincount(which, is_new).astype("<u4")[:, None], bucket_bits)

    def judge(group: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k.as_py(), "<u8"), dtype=np.uint64) for k in group.column("keys")]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        docs = np.bincount(which, np.concatenate([unpack(v.as_py(), "<u4") for v in group.column("values")]))[which]
        verdicts = np.where(docs > common, 2, docs > 1).astype(np.uint8)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"block": group.column("block"), "bucket": group.column("bucket"),
                         "verdicts": [pack(v) for v in np.split(verdicts, cuts)]})

    return stored(blocks.mapInArrow(ask, REQUEST).groupBy("bucket")
                  .applyInArrow(judge, "block long, bucket long, verdicts binary"), "anchor-verdicts")


SEGMENTS = "bucket long, block long, keys binary, ids binary, sizes binary, tokens binary, words binary"


def _pass_shard(segments: list[tuple[int, int, list]], window: int) -> list[int]:
    """For each (id, key, words), a bit for each window that stands in a segment with a smaller id.

    Only segments with the same key can share windows. Where all of them are equal, as among whole
    copies of a document, the smallest id says it all, and only the others need the automaton.
    """
    lowest: dict[int, int] = {}
    example: dict[int, list] = {}
    mixed = set()
    for doc_id, key, words in segments:
        if example.setdefault(key, words) != words:
            mixed.add(key)
        lowest[key] = min(doc_id, lowest.get(key, doc_id))
    automaton, found, held, current = SuffixAutomaton(), [0] * len(segments), [], None
    for i in sorted(range(len(segments)), key=lambda i: segments[i][0]):
        doc_id, key, words = segments[i]
        every = (1 << len(words) - window + 1) - 1
        if key not in mixed:
            found[i] = every if doc_id > lowest[key] else 0
            continue
        if doc_id != current:
            for new in held:
                automaton.add(new)
            held, current = [], doc_id
        found[i] = sum(1 << n for n, length in enumerate(automaton.matches(words)[window - 1:]) if length >= window)
        if found[i] != every:
            held.append(words)
    return found


def remove_repeats(docs: DataFrame, window: int = 13, block_chars: int = 8_000_000, shard_words: int = 1_000_000,
                   common: int = 4_096) -> DataFrame:
    """``docs`` (doc_id, text) without the words that an earlier document has in a row of ``window`` or more.

    Earlier is what has a smaller doc_id; documents without one come last, and those that share one
    don't count for each other. Windows are judged on the texts as they came. Words are runs without
    ASCII white space. Returns doc_id, n_words, n_removed and text, the words left with one space
    between them. A null text counts as empty. Repeated rows stay, other columns are ignored, and an
    empty table gives an empty result. Anchors of more than ``common`` documents are split up.
    """
    blocks = word_blocks(docs.select("doc_id", "text"), block_chars)
    total = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    bucket_bits = max(1, (total // shard_words).bit_length())
    known = blocks.join(by_block(_anchor_verdicts(blocks, window, bucket_bits, common), "anchors", "verdicts"), "block", "left")

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row, window)
                distinct, _ = block.open_segments(row["anchors"] or [])
                keys = np.array([key for _, key, _ in distinct.values()], np.uint64)
                contents, ids = list(distinct), np.array([low for *_, low in distinct.values()], np.int64)
                order = np.argsort(keys, kind="stable")
                cuts, rows = bucket_cuts(keys[order], bucket_bits), []
                for bucket, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    if i < j:
                        own = [contents[k] for k in order[i:j]]
                        words, tokens = np.unique(np.frombuffer(b"".join(own), "<i4"), return_inverse=True)
                        rows.append((bucket, row["block"], keys[order[i:j]].tobytes(), pack(ids[order[i:j]]),
                                     pack(np.array([len(c) // 4 for c in own], "<i4")), pack(tokens.astype("<i4")),
                                     block.hashes[words].tobytes()))
                if rows:
                    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     names=["bucket", "block", "keys", "ids", "sizes", "tokens", "words"])

    def search(group: pa.Table) -> pa.Table:
        segments, counts = [], []
        for row in group.to_pylist():
            words = np.frombuffer(row["words"], "<u8")[unpack(row["tokens"], "<i4")].tolist()
            ends = np.cumsum(unpack(row["sizes"], "<i4")).tolist()
            segments += [(doc_id, key, words[a:b]) for doc_id, key, a, b in zip(
                unpack(row["ids"], "<i8").tolist(), np.frombuffer(row["keys"], "<u8").tolist(), [0, *ends], ends)]
            counts.append(len(ends))
        found = np.array(_pass_shard(segments, window), "<u4")
        return pa.table({"block": group.column("block"), "bucket": group.column("bucket"),
                         "found": [pack(f) for f in np.split(found, np.cumsum(counts)[:-1])]})

    # A segment has no more windows than there are places for an anchor in one.
    assert window - min(ANCHOR_WORDS, window) < 32, "windows of a segment are sent as 32 bits"
    found = stored(known.mapInArrow(send, SEGMENTS).groupBy("bucket")
                   .applyInArrow(search, "block long, bucket long, found binary"), "repeated-windows")

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row, window)
                distinct, places = block.open_segments(row["anchors"] or [])
                lows = np.array([low for *_, low in distinct.values()], np.int64)
                bits = np.zeros(len(distinct), np.int64)
                order = np.argsort(np.array([key for _, key, _ in distinct.values()], np.uint64), kind="stable")
                if len(order):
                    bits[order] = np.concatenate([unpack(f["found"], "<u4") for f in row["found"]])
                number, start, end = places
                copied = block.order[block.doc[start]] > lows[number]  # all of it stands in an earlier document here
                edges = np.zeros(len(block.tokens) + 1, np.int64)
                for at in range(window - min(ANCHOR_WORDS, window) + 1):
                    gone = start[(start + at <= end) & (copied | (bits[number] >> at & 1 > 0))] + at
                    edges += np.bincount(gone, minlength=len(edges)) - np.bincount(gone + window, minlength=len(edges))
                keep = np.cumsum(edges)[:-1] == 0
                left = np.bincount(block.doc, keep, len(block.lengths)).astype(np.int64)
                words = pa.array(block.words, pa.large_binary()).take(pa.array(block.tokens[keep]))
                texts = pc.binary_join(pa.LargeListArray.from_arrays(np.append(0, np.cumsum(left)), words),
                                               pa.scalar(b" ", pa.large_binary()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.ids, pa.int64()), pa.array(block.lengths), pa.array(block.lengths - left),
                     texts.cast(pa.large_string())], names=["doc_id", "n_words", "n_removed", "text"])

    return known.join(by_block(found, "found", "found"), "block", "left") \
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
