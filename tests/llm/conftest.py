"""Rows with nulls, repeats, ties, long texts and clashing column names, made up for these tests."""

from __future__ import annotations

import os

import pytest

LONG = "word " * 20_000 + "é\U0001f600 end"
TEXTS = [(5, "The quick brown fox jumps over the lazy dog. " * 8), (3, None), (2, ""), (9, LONG), (5, "another text with id five"),
         (None, "no id at all"), (7, "The quick brown fox jumps over the lazy dog. " * 8), (7, "x"), (7, "x"), (1, " \n\t ")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None if n % 3 == 0 else f"s{n % 2}", n, "clash") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long, score string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
