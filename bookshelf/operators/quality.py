"""Data-quality reports: duplicates, incomplete rows, odd scores and label variants.

Text is compared through its normal form (NFKC, case-folded, white space runs
collapsed, trimmed), computed once per row before any grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookshelf.functions.text import is_blank, normal_form, normal_form_of
from bookshelf.operators.components import connected_components
from bookshelf.operators.listing import review_scores
from bookshelf.operators.requests import OK, decoded_book_requests
from bookshelf.schemas import BOOK_TEXT_COLUMNS

# Summaries shorter than this never link two books.
LONG_SUMMARY = 100


def _non_empty(col):
    return col.isNotNull() & (col != "")


def normalized_titles(books: DataFrame) -> DataFrame:
    """book_id with the normal forms of title and author, for books where both are non-empty."""
    normed = books.select("book_id", normal_form(F.col("title")).alias("norm_title"),
                          normal_form(F.col("author")).alias("norm_author"))
    return normed.where(_non_empty(F.col("norm_title")) & _non_empty(F.col("norm_author")))


def duplicate_books(books: DataFrame) -> DataFrame:
    """Groups of two or more books sharing normal title and normal author."""
    return normalized_titles(books).groupBy("norm_title", "norm_author").agg(
        F.count(F.lit(1)).alias("book_count"),
        F.array_sort(F.collect_list("book_id")).alias("book_ids"),
        F.min("book_id").alias("first_book_id"),
    ).where(F.col("book_count") >= 2)


def merged_book_ids(books: DataFrame) -> DataFrame:
    """(book_id, merged_into) for every book that repeats the title and author of a lower id."""
    normed = normalized_titles(books)
    first = normed.groupBy("norm_title", "norm_author").agg(
        F.min("book_id").alias("merged_into"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return normed.join(first, ["norm_title", "norm_author"]).where(F.col("book_id") != F.col("merged_into")) \
        .select("book_id", "merged_into")


def _moved(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with ``kept``, the id that stands for their ``book_id`` after the merge."""
    return rows.join(merged, "book_id", "left").withColumn("kept", F.coalesce("merged_into", "book_id"))


def merge_books(books: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per group of repeated books, with ``merged_count``, the books in it.

    The lowest id stays with its own values; a blank summary or genre is filled from the next
    book of the group that has one.
    """
    def own(column: str) -> Column:
        return F.min_by(column, "book_id")

    def filled(column: str) -> Column:
        value = F.when(~is_blank(F.col(column)), F.col(column))
        return F.coalesce(F.min_by(value, F.when(value.isNotNull(), F.col("book_id"))), own(column)).alias(column)

    return _moved(books, merged).groupBy("kept").agg(
        own("title").alias("title"), own("author").alias("author"), filled("summary"), filled("genre"),
        F.count(F.lit(1)).alias("merged_count")).withColumnRenamed("kept", "book_id")


def move_reviews(reviews: DataFrame, merged: DataFrame) -> DataFrame:
    """All reviews, those of merged books under the id that stays."""
    return _moved(reviews, merged).select(F.col("kept").alias("book_id"), "review_text", "review_score")


def duplicate_add_requests(books: DataFrame, book_requests: DataFrame) -> DataFrame:
    """Accepted add requests whose normal title and author match a stored book."""
    accepted = decoded_book_requests(book_requests).where(F.col("status") == OK).select(
        "seq", "received_at", normal_form(F.col("title")).alias("norm_title"),
        normal_form(F.col("author")).alias("norm_author"))
    accepted = accepted.where(_non_empty(F.col("norm_title")) & _non_empty(F.col("norm_author")))
    stored = normalized_titles(books).groupBy("norm_title", "norm_author") \
        .agg(F.array_sort(F.collect_list("book_id")).alias("matching_book_ids"))
    return accepted.join(stored, ["norm_title", "norm_author"]).select("seq", "received_at", "matching_book_ids")


def genre_variants(books: DataFrame) -> DataFrame:
    """Raw genre spellings grouped by normal form, with book counts."""
    normed = books.where(F.col("genre").isNotNull()).select("genre", normal_form(F.col("genre")).alias("norm_genre")) \
        .where(F.col("norm_genre") != "")
    return normed.groupBy("norm_genre").agg(
        F.array_sort(F.collect_set("genre")).alias("variants"),
        F.count(F.lit(1)).alias("book_count"),
    ).select("norm_genre", "variants", F.size("variants").cast("bigint").alias("variant_count"), "book_count")


def author_name_variants(author_lookups: DataFrame, books: DataFrame) -> DataFrame:
    """Looked-up names matching catalogue authors only after normalisation."""
    authors = books.where(F.col("author").isNotNull()).select("author").distinct()
    names = author_lookups.where(F.col("name").isNotNull()).select("name").distinct() \
        .join(authors.withColumnRenamed("author", "name"), "name", "left_anti") \
        .withColumn("_norm", normal_form(F.col("name"))).where(F.col("_norm") != "")
    normed_authors = authors.withColumn("_norm", normal_form(F.col("author")))
    return names.join(normed_authors, "_norm", "inner").groupBy("name") \
        .agg(F.array_sort(F.collect_set("author")).alias("catalogue_authors"))


def first_author(books: DataFrame) -> str | None:
    """The author of the lowest-numbered book that names one."""
    return books.where(~is_blank(F.col("author"))).agg(F.min_by("author", "book_id")).first()[0]


def _books_of(books: DataFrame, name: str | None) -> DataFrame:
    """Books whose author has the same non-empty normal form as ``name``."""
    target = normal_form_of(name)
    return books.where(normal_form(F.col("author")) == F.lit(target)) if target else books.limit(0)


def review_listing_by_author(reviews: DataFrame, books: DataFrame, name: str | None) -> DataFrame:
    """Every stored review of an author's books, however the name is spelled; repeats stay."""
    matched = _books_of(books, name).select("book_id", F.col("title").alias("book_title"), "author")
    return reviews.select("book_id", "review_text").join(matched, "book_id") \
        .select("book_id", "book_title", "author", "review_text")


def books_by_author(books: DataFrame, reviews: DataFrame, name: str | None) -> DataFrame:
    """Books whose author matches ``name`` after normalisation, with mean scores."""
    matched = _books_of(books, name)
    scores = review_scores(reviews.join(matched.select("book_id"), "book_id", "left_semi")) \
        .select("book_id", "average_score")
    return matched.select("book_id", "title", "author", "genre").join(scores, "book_id", "left")


def incomplete_books(books: DataFrame) -> DataFrame:
    """Books with a null, empty or blank title, author, summary or genre, naming those columns."""
    flags = F.array(*[F.when(is_blank(F.col(c)), F.lit(c)) for c in BOOK_TEXT_COLUMNS])
    missing = F.filter(flags, lambda x: x.isNotNull())
    return books.select("book_id", missing.alias("missing")).where(F.size("missing") > 0)


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews stored more than once with identical book, text and score."""
    return reviews.groupBy("book_id", "review_text", "review_score") \
        .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def out_of_range_scores(reviews: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Per book id: stored reviews with a score outside [low, high] (NaN and infinities included)."""
    score = F.col("review_score")
    bad = score.isNotNull() & (F.isnan(score) | (score < F.lit(low)) | (score > F.lit(high)))
    return reviews.groupBy("book_id").agg(
        F.count(F.when(bad, 1)).alias("bad_reviews"),
        F.count(F.lit(1)).alias("total_reviews"),
        F.min(F.when(bad, score)).alias("min_bad_score"),
        F.max(F.when(bad, score)).alias("max_bad_score"),
    ).where(F.col("bad_reviews") > 0)


def duplicate_book_clusters(books: DataFrame) -> DataFrame:
    """Connected components of books linked by equal title and author or equal long summary.

    Instead of every pair inside a group, each member of a group is linked to its
    first book only; that connects the same books.
    """
    by_title = normalized_titles(books).select(
        "book_id", F.lit("t").alias("_kind"), F.col("norm_title").alias("_k1"), F.col("norm_author").alias("_k2"))
    summaries = books.select("book_id", normal_form(F.col("summary")).alias("_k1")) \
        .where(F.length("_k1") >= LONG_SUMMARY)
    by_summary = summaries.select("book_id", F.lit("s").alias("_kind"), "_k1", F.lit("").alias("_k2"))
    memberships = by_title.unionByName(by_summary)
    first = memberships.groupBy("_kind", "_k1", "_k2").agg(F.min("book_id").alias("first"))
    labels = connected_components(memberships.join(first, ["_kind", "_k1", "_k2"]), "book_id", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("book_id"), F.col("component").alias("cluster_id"), "cluster_size")


# Reference SQL (DuckDB dialect) for the reports that need no Unicode normal form.

REPEATED_REVIEWS_SQL = """
SELECT book_id, review_text, review_score, count(*) AS copies
FROM reviews GROUP BY book_id, review_text, review_score HAVING count(*) >= 2
"""

OUT_OF_RANGE_SCORES_SQL = """
SELECT book_id,
       count(*) FILTER (WHERE review_score IS NOT NULL AND (isnan(review_score) OR review_score < 1
                                                            OR review_score > 5)) AS bad_reviews,
       count(*) AS total_reviews,
       min(review_score) FILTER (WHERE isnan(review_score) OR review_score < 1 OR review_score > 5)
         AS min_bad_score,
       max(review_score) FILTER (WHERE isnan(review_score) OR review_score < 1 OR review_score > 5)
         AS max_bad_score
FROM reviews GROUP BY book_id
HAVING bad_reviews > 0
"""
