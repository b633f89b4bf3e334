"""Word search over the catalogue, answered from a stored index.

The index has one row per book and word, sorted by word, so a query reads only the parts of
the files that hold its own words. Books are ranked by BM25.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookshelf.functions.text import normal_form
from bookshelf.operators.ordering import top_k

# How soon repeats of a word stop counting, and how much long books are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

BOOK_LENGTHS = "book_id bigint, title string, length bigint"
WORD_INDEX = "word string, book_id bigint, count bigint, length bigint"


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, marks and numbers in its normal form; null has none."""
    return F.regexp_extract_all(F.coalesce(normal_form(text), F.lit("")), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _book_words(books: DataFrame) -> DataFrame:
    text = F.concat_ws("\n", "title", "author", "summary")
    return books.select("book_id", "title", words_of(text).alias("words"))


def book_lengths(books: DataFrame) -> DataFrame:
    """Every book with its title and its number of words, repeats counted."""
    return _book_words(books).select("book_id", "title", F.size("words").cast("bigint").alias("length"))


def word_index(books: DataFrame) -> DataFrame:
    """Per word and book: how often the word stands in it, and the book's number of words."""
    return _book_words(books).select("book_id", F.size("words").cast("bigint").alias("length"),
                                     F.explode("words").alias("word")) \
        .groupBy("word", "book_id", "length").agg(F.count(F.lit(1)).alias("count")) \
        .repartitionByRange("word", "book_id").sortWithinPartitions("word", "book_id") \
        .select("word", "book_id", "count", "length")


def search(spark: SparkSession, index: DataFrame, lengths: DataFrame, query: str, k: int = 10) -> DataFrame:
    """The k books that match ``query`` best; its case, word order and repeated words don't matter.

    ``index`` and ``lengths`` are the stored results of ``word_index`` and ``book_lengths``.
    """
    asked = spark.range(1).select(F.array_distinct(words_of(F.lit(query))).alias("words")).first().words
    total = lengths.agg(F.count(F.lit(1)).alias("books"), F.avg("length").alias("mean")).first()
    found = index.where(F.col("word").isin(asked))
    having = F.col("having")
    rarity = F.log(1 + (F.lit(total.books) - having + 0.5) / (having + 0.5))
    # A book without words is never found, so the mean is positive wherever it is used.
    size = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(total.mean or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("count") / (F.col("count") + SATURATION * size)
    scores = found.join(found.groupBy("word").agg(F.count(F.lit(1)).alias("having")), "word") \
        .groupBy("book_id").agg(F.round(F.sum(weight), 6).alias("score"))
    best = top_k(scores, [F.desc("score"), F.asc("book_id")], k)
    return best.join(lengths.select("book_id", "title"), "book_id").select("rank", "book_id", "title", "score")
