"""Token ids, their files and packed sequences against direct encoding."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bookshelf.llm import packing, token_files
from bookshelf.llm.tokens import word_encoder


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(alphabet="abZé ß'\n\t s1²,.-$ 　\xa0я中<|endoftext|>", max_size=40), max_size=5))
def test_cached_ids_equal_direct_ids(tokenizer, texts):
    direct = Tokenizer.from_file(tokenizer)
    expected = [np.array(direct.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert word_encoder(tokenizer).encode(texts) == expected


@given(st.lists(st.integers(0, 63).flatmap(lambda b: st.integers(0, 2 ** (b + 1) - 1)), max_size=300))
def test_any_ids_survive_packing_into_words(ids):
    ids = np.array(ids, np.uint64)
    assert (token_files.decode_ids(*token_files.encode_ids(ids)) == ids).all()


@given(st.lists(st.lists(st.integers(0, 63).flatmap(lambda b: st.integers(0, 2 ** (b + 1) - 1)), max_size=80), max_size=6))
def test_documents_packed_together_start_at_new_words(documents):
    arrays = [np.array(d, np.uint64) for d in documents]
    words, escapes = token_files.encode_ids(np.concatenate([*arrays, np.empty(0, np.uint64)]), np.array([len(a) for a in arrays], int))
    alone = [token_files.encode_ids(a)[0] for a in arrays]
    ends = np.cumsum([0, *map(len, alone)])
    assert ends[-1] == len(words)
    for ids, start, end in zip(arrays, ends, ends[1:]):
        assert (token_files.decode_ids(words[start:end], escapes) == ids).all()


def test_token_files_hold_every_document_in_order(spark, odd_docs, no_docs, tokenizer, tmp_path):
    token_files.write_token_files(odd_docs, str(tmp_path / "a"), tokenizer, end_id=2, ids_per_block=50)
    rows = token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    direct = Tokenizer.from_file(tokenizer)
    expected = sorted((-1 if r.doc_id is None else r.doc_id, [*direct.encode(r.text or "", add_special_tokens=False).ids, 2])
                      for r in odd_docs.collect())
    found = [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert sorted(found) == expected and [i for i, _ in found] == [i for i, _ in expected]
    assert [r.start for r in rows] == np.cumsum([0] + [len(ids) for _, ids in found])[:-1].tolist()
    token_files.write_token_files(no_docs, str(tmp_path / "b"), tokenizer, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_sequences_are_full_and_lose_nothing(spark, odd_docs, no_docs, tokenizer, tmp_path):
    for name, docs in (("a", odd_docs), ("b", no_docs)):
        packing.cut_documents(docs, tokenizer, end_id=0, capacity=64).write.parquet(str(tmp_path / name))
        pieces = spark.read.parquet(str(tmp_path / name))
        placed = packing.pack_pieces(pieces, 64).collect()
        assert len(placed) == pieces.count()
        sequences = {}
        for row in placed:
            assert row.length * 4 == len(row.ids) and (row.piece == 0 or row.length == 64)
            sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        for parts in sequences.values():
            parts.sort()
            assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
            assert sum(n for _, n in parts) <= 64
        joined = packing.pack_documents(docs, str(tmp_path / f"{name}-packed"), tokenizer, 0, 64).collect()
        assert sum(len(r.ids) for r in joined) == 4 * sum(r.length for r in placed)
        short = packing.pack_documents(docs, str(tmp_path / f"{name}-short"), tokenizer, 0, 64, id_bytes=2).collect()
        assert sorted(np.frombuffer(r.ids, "<u2").tolist() for r in short) \
            == sorted(np.frombuffer(r.ids, "<u4").tolist() for r in joined)


def test_two_pieces_replace_the_smallest_if_they_fit_better():
    # The longest that fit are 60 and 30, which leaves 10; 25 and 15 in place of 30 fill the sequence.
    slots, sequences = packing.plan_sequences({60: 1, 30: 1, 25: 1, 15: 1}, 100)
    first = sorted(length for length, _, _, sequence, _, _ in slots if sequence == 0)
    assert first == [15, 25, 60] and sequences == 2
