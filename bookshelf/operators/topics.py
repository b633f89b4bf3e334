"""Topics of the catalogue, learned from the words of its summaries alone.

Each topic is a distribution over words, and each book gets the topic that its summary fits best. The
distributions are learned by expectation maximisation: every step shares each summary out among the
topics, and adds up each topic's words. Shares are whole numbers of a small unit, so sums don't depend
on the order in which tasks end, and the same input and seed give the same topics on any cluster. Only the
sums of the ``size`` words of the vocabulary reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookshelf.operators.ordering import top_k
from bookshelf.operators.search import words_of

VOCABULARY = "term int, word string, books bigint"
SUMMARY_TERMS = "book_id bigint, terms array<int>"
TOPIC_MODEL = "term int, word string, weights array<double>"

SHARE_UNITS = 1 << 20
# The first steps blur the differences between topics, which keeps them from settling too early.
FIRST_SHARPNESS, SHARPER = 0.3, 0.03
SMOOTHING = 0.1


def summary_vocabulary(books: DataFrame, size: int = 20_000) -> DataFrame:
    """The ``size`` words that stand in most summaries, leaving out those in one book or over a quarter of them."""
    words = books.select(F.explode(F.array_distinct(words_of(F.col("summary")))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    telling = counts.where((F.col("books") >= 2) & (F.col("books") <= books.count() / 4))
    return top_k(telling, [F.desc("books"), F.asc("word")], size, rank_name="_rank") \
        .select((F.col("_rank") - 1).alias("term"), "word", "books")


def summary_terms(books: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every book whose summary has a word, with the vocabulary's words in it by number, repeats included."""
    words = books.select("book_id", F.explode(words_of(F.col("summary"))).alias("word"))
    return words.join(F.broadcast(vocabulary), "word", "left").groupBy("book_id") \
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))


def _fit(terms: pd.Series, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms in a row, the summary of each, and how well each summary fits each topic."""
    lengths = [len(t) for t in terms]
    flat = np.concatenate([np.asarray(t, dtype=np.int64) for t in terms]) if sum(lengths) else np.zeros(0, dtype=np.int64)
    rows = np.repeat(np.arange(len(terms)), lengths)
    return flat, rows, np.stack([np.bincount(rows, topic[flat], len(terms)) for topic in weights], axis=1)


def _topic_sums(summaries: DataFrame, weights: np.ndarray, sharpness: float) -> np.ndarray:
    """How much of each term every topic gets when summaries are shared out by how well they fit."""
    k, size = weights.shape

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((size, k), dtype=np.int64)
        for batch in batches:
            flat, rows, fit = _fit(batch["terms"], weights)
            shares = np.exp(sharpness * (fit - fit.max(axis=1, keepdims=True)))
            shares = np.rint(shares / shares.sum(axis=1, keepdims=True) * SHARE_UNITS)
            for topic in range(k):
                sums[:, topic] += np.bincount(flat, shares[rows, topic], size).astype(np.int64)
        seen = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame({"term": seen.astype(np.int32), "sums": list(sums[seen])})

    found = summaries.select("terms").mapInPandas(share, "term int, sums array<bigint>") \
        .groupBy("term").agg(F.array(*[F.sum(F.col("sums")[t]) for t in range(k)]).alias("sums")).collect()
    total = np.zeros((size, k))
    for row in found:
        total[row.term] = row.sums
    return total.T / SHARE_UNITS


def learn_topics(summaries: DataFrame, vocabulary: DataFrame, k: int = 14, seed: int = 17, steps: int = 40) -> DataFrame:
    """Each word of the vocabulary with its log probability in each of k topics.

    ``summaries`` is a stored table of ``summary_terms``, as every step reads it.
    """
    words = vocabulary.orderBy("term").collect()
    sums = np.random.default_rng(seed).random((k, len(words))) + 0.5
    for step in range(steps if words else 0):
        weights = np.log((sums + SMOOTHING) / (sums + SMOOTHING).sum(axis=1, keepdims=True))
        sums = _topic_sums(summaries, weights, min(1.0, FIRST_SHARPNESS + step * SHARPER))
    weights = np.log((sums + SMOOTHING) / (sums + SMOOTHING).sum(axis=1, keepdims=True))
    return vocabulary.sparkSession.createDataFrame(
        [(w.term, w.word, weights[:, w.term].tolist()) for w in words], TOPIC_MODEL)


def assign_topics(summaries: DataFrame, model: DataFrame, k: int = 14) -> DataFrame:
    """(book_id, topic): the topic from 1 to k that each summary fits best, the first if none of its words is known."""
    rows = model.orderBy("term").collect()
    weights = np.array([r.weights for r in rows]).reshape(len(rows), k).T

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = _fit(batch["terms"], weights)[2].argmax(axis=1) if len(batch) else []
            yield pd.DataFrame({"book_id": batch["book_id"], "topic": np.asarray(best, dtype=np.int32) + 1})

    return summaries.mapInPandas(assign, "book_id bigint, topic int")


def typical_words(model: DataFrame, count: int = 10) -> DataFrame:
    """(topic, rank, word): the words that tell each topic best from the others.

    A word counts by its probability in the topic, and by how much higher that is than in all topics together.
    """
    share = F.exp("weight")
    overall = F.log(F.aggregate("weights", F.lit(0.0), lambda total, w: total + F.exp(w)) / F.size("weights"))
    found = model.select("word", overall.alias("overall"), F.posexplode("weights").alias("topic", "weight")) \
        .select((F.col("topic") + 1).alias("topic"), "word", (share * (F.col("weight") - F.col("overall"))).alias("telling"))
    ranked = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("telling"), "word"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= count).select("topic", "rank", "word")
