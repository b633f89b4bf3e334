"""Catalogue listings and review statistics.

Reviews are aggregated per ``book_id`` before any join, so the join sees one row
per book whatever the review skew: a book holding a large share of all reviews
is folded by the partial aggregate on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookshelf.functions.text import genre_key
from bookshelf.operators.ordering import top_k, top_k_per_group

BOOK_COLUMNS = ["book_id", "title", "author", "summary", "genre"]


def review_scores(reviews: DataFrame) -> DataFrame:
    """Per distinct ``book_id`` (nulls form one group): counts, sum and extremes of scores."""
    return reviews.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("review_score").alias("scored_count"),
        F.sum("review_score").alias("score_sum"),
        F.avg("review_score").alias("average_score"),
        F.min("review_score").alias("min_score"),
        F.max("review_score").alias("max_score"),
    )


def books_with_scores(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every book, its five columns unchanged, with the mean of its non-null review scores."""
    scores = review_scores(reviews.where(F.col("book_id").isNotNull())).select("book_id", "average_score")
    return books.select(*BOOK_COLUMNS).join(scores, "book_id", "left")


def book_by_id(books: DataFrame, reviews: DataFrame, book_id: int) -> DataFrame:
    """The listing row of one book; no rows when the catalogue lacks the id."""
    key = F.lit(book_id).cast("bigint")
    return books_with_scores(books.where(F.col("book_id") == key), reviews.where(F.col("book_id") == key))


def reviews_with_titles(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Every review with its book's title; orphan reviews keep a null title."""
    titles = books.select("book_id", F.col("title").alias("book_title"))
    return reviews.select("book_id", "review_text").join(titles, "book_id", "left") \
                  .select("book_id", "book_title", "review_text")


def reviews_for_book(reviews: DataFrame, books: DataFrame, book_id: int) -> DataFrame:
    """All reviews of one book id, even when the book is no longer catalogued."""
    key = F.lit(book_id).cast("bigint")
    return reviews_with_titles(reviews.where(F.col("book_id") == key), books.where(F.col("book_id") == key))


def _ranked_books(books: DataFrame, reviews: DataFrame) -> DataFrame:
    scores = review_scores(reviews.where(F.col("book_id").isNotNull()))
    return books.join(scores, "book_id", "inner")


def top_books(books: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """The k reviewed books with the highest mean score; ties by ascending id, nulls last."""
    ranked = _ranked_books(books.select("book_id", "title"), reviews)
    order = [F.desc_nulls_last("average_score"), F.asc("book_id")]
    return top_k(ranked, order, k).select(
        "rank", "book_id", F.col("title").alias("book_title"), "average_score")


def top_books_by_genre(books: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """The k best reviewed books within each trimmed, lower-cased genre."""
    keyed = books.select("book_id", "title", genre_key(F.col("genre")).alias("genre")) \
                 .where(F.col("genre").isNotNull())
    ranked = _ranked_books(keyed, reviews)
    order = [F.desc_nulls_last("average_score"), F.asc("book_id")]
    return top_k_per_group(ranked, ["genre"], order, k, salt_col="book_id").select(
        "genre", "rank", "book_id", F.col("title").alias("book_title"), "average_score")


def top_books_min_reviews(books: DataFrame, reviews: DataFrame, k: int = 5,
                          min_reviews: int = 20) -> DataFrame:
    """The k best books among those with at least ``min_reviews`` non-null scores."""
    ranked = _ranked_books(books.select("book_id", "title"), reviews) \
        .where(F.col("scored_count") >= min_reviews)
    order = [F.desc("average_score"), F.asc("book_id")]
    return top_k(ranked, order, k).select(
        "rank", "book_id", F.col("title").alias("book_title"),
        F.col("scored_count").alias("scored_reviews"), "average_score")


def unreviewed_books(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Books with no non-null review score, with their count of (null-scored) reviews."""
    scores = review_scores(reviews.where(F.col("book_id").isNotNull()))
    return (books.select("book_id", "title").join(scores, "book_id", "left")
                 .where(F.coalesce(F.col("scored_count"), F.lit(0)) == 0)
                 .select("book_id", "title",
                         F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count")))


def orphan_reviews(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Review counts for book ids that are null or name no catalogued book."""
    scores = review_scores(reviews)
    return scores.join(books.select("book_id"), "book_id", "left_anti").select(
        "book_id", "review_count", "scored_count", "average_score")


def review_stats_per_book(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Per reviewed book id: counts, mean, lowest and highest score, and catalogue membership."""
    marker = books.select("book_id", F.lit(True).alias("in_catalogue"))
    return review_scores(reviews).join(marker, "book_id", "left").select(
        "book_id", "review_count", "scored_count", "average_score", "min_score", "max_score",
        F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue"))


def author_score_summary(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per exact author string: books, reviews and the review-weighted mean score."""
    scores = review_scores(reviews.where(F.col("book_id").isNotNull()))
    per_book = books.where(F.col("author").isNotNull()).select("book_id", "author") \
                    .join(scores, "book_id", "left")
    return per_book.groupBy("author").agg(
        F.count(F.lit(1)).alias("book_count"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
        (F.sum("score_sum") / F.sum("scored_count")).alias("average_score"),
    )


def genre_score_summary(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per normalised genre (blank is the null genre): books, reviewed books, reviews, mean."""
    scores = review_scores(reviews.where(F.col("book_id").isNotNull()))
    per_book = books.select("book_id", genre_key(F.col("genre")).alias("genre")) \
                    .join(scores, "book_id", "left")
    return per_book.groupBy("genre").agg(
        F.count(F.lit(1)).alias("book_count"),
        F.count("review_count").alias("reviewed_book_count"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
        (F.sum("score_sum") / F.sum("scored_count")).alias("average_score"),
    )


def score_histogram_by_genre(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Counts of catalogued reviews per genre and whole-number score bucket."""
    buckets = (reviews.where(F.col("review_score").isNotNull() & F.col("book_id").isNotNull())
                      .groupBy("book_id", F.floor("review_score").cast("bigint").alias("bucket"))
                      .agg(F.count(F.lit(1)).alias("n")))
    genres = books.select("book_id", genre_key(F.col("genre")).alias("genre"))
    return buckets.join(genres, "book_id", "inner").groupBy("genre", "bucket") \
                  .agg(F.sum("n").cast("bigint").alias("reviews"))


def reviews_of_removed_books(books: DataFrame, reviews: DataFrame, delete_requests: DataFrame) -> DataFrame:
    """Stored books named by a removal request, with the reviews they leave behind."""
    named = delete_requests.select("book_id").distinct()
    removed = books.select("book_id", "title").join(named, "book_id", "left_semi")
    counts = reviews.join(removed.select("book_id"), "book_id", "left_semi").groupBy("book_id") \
                    .agg(F.count(F.lit(1)).alias("review_count"))
    return removed.join(counts, "book_id", "left").select(
        "book_id", "title", F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"))


# Reference SQL (DuckDB dialect, tables as views named after them) stating what the
# listings above return. Tests run these over the same tables and compare.

BOOKS_WITH_SCORES_SQL = """
SELECT b.book_id, b.title, b.author, b.summary, b.genre, s.average_score
FROM books b
LEFT JOIN (SELECT book_id, avg(review_score) AS average_score
           FROM reviews WHERE book_id IS NOT NULL GROUP BY book_id) s USING (book_id)
"""

BOOK_BY_ID_SQL = """
SELECT b.book_id, b.title, b.author, b.summary, b.genre,
       (SELECT avg(review_score) FROM reviews r WHERE r.book_id = b.book_id) AS average_score
FROM books b WHERE b.book_id = 7
"""

REVIEWS_WITH_TITLES_SQL = """
SELECT r.book_id, b.title AS book_title, r.review_text
FROM reviews r LEFT JOIN books b ON r.book_id = b.book_id
"""

REVIEWS_FOR_BOOK_SQL = """
SELECT r.book_id, b.title AS book_title, r.review_text
FROM reviews r LEFT JOIN books b ON r.book_id = b.book_id
WHERE r.book_id = 7
"""

TOP_BOOKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s.average_score DESC NULLS LAST, b.book_id) AS INTEGER) AS rank,
       b.book_id, b.title AS book_title, s.average_score
FROM books b
JOIN (SELECT book_id, avg(review_score) AS average_score FROM reviews GROUP BY book_id) s USING (book_id)
ORDER BY rank LIMIT 5
"""

TOP_BOOKS_MIN_REVIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s.average_score DESC, b.book_id) AS INTEGER) AS rank,
       b.book_id, b.title AS book_title, s.scored_reviews, s.average_score
FROM books b
JOIN (SELECT book_id, count(review_score) AS scored_reviews, avg(review_score) AS average_score
      FROM reviews GROUP BY book_id HAVING count(review_score) >= 20) s USING (book_id)
ORDER BY rank LIMIT 5
"""

TOP_BOOKS_BY_GENRE_SQL = """
WITH scored AS (
  SELECT lower(regexp_replace(b.genre, '^\\s+|\\s+$', '', 'g')) AS genre, b.book_id, b.title, s.average_score
  FROM books b
  JOIN (SELECT book_id, avg(review_score) AS average_score FROM reviews GROUP BY book_id) s USING (book_id)
), ranked AS (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY average_score DESC NULLS LAST, book_id)
                     AS INTEGER) AS rank, book_id, title AS book_title, average_score
  FROM scored WHERE genre IS NOT NULL AND genre <> ''
)
SELECT * FROM ranked WHERE rank <= 5
"""

UNREVIEWED_BOOKS_SQL = """
SELECT b.book_id, b.title, CAST(count(r.book_id) AS BIGINT) AS review_count
FROM books b LEFT JOIN reviews r ON r.book_id = b.book_id
GROUP BY b.book_id, b.title
HAVING count(r.review_score) = 0
"""

ORPHAN_REVIEWS_SQL = """
SELECT r.book_id, count(*) AS review_count, count(r.review_score) AS scored_count,
       avg(r.review_score) AS average_score
FROM reviews r
WHERE r.book_id IS NULL OR r.book_id NOT IN (SELECT book_id FROM books)
GROUP BY r.book_id
"""

REVIEW_STATS_PER_BOOK_SQL = """
SELECT r.book_id, count(*) AS review_count, count(r.review_score) AS scored_count,
       avg(r.review_score) AS average_score, min(r.review_score) AS min_score, max(r.review_score) AS max_score,
       coalesce(bool_or(b.book_id IS NOT NULL), false) AS in_catalogue
FROM reviews r LEFT JOIN books b ON r.book_id = b.book_id
GROUP BY r.book_id
"""

AUTHOR_SCORE_SUMMARY_SQL = """
SELECT b.author,
       count(DISTINCT b.book_id) AS book_count,
       count(r.book_id) AS review_count,
       avg(r.review_score) AS average_score
FROM books b LEFT JOIN reviews r ON r.book_id = b.book_id
WHERE b.author IS NOT NULL
GROUP BY b.author
"""

GENRE_SCORE_SUMMARY_SQL = """
WITH g AS (
  SELECT book_id, nullif(lower(regexp_replace(genre, '^\\s+|\\s+$', '', 'g')), '') AS genre FROM books
)
SELECT g.genre, count(DISTINCT g.book_id) AS book_count,
       count(DISTINCT r.book_id) AS reviewed_book_count,
       count(r.book_id) AS review_count,
       avg(r.review_score) AS average_score
FROM g LEFT JOIN reviews r ON r.book_id = g.book_id
GROUP BY g.genre
"""

SCORE_HISTOGRAM_BY_GENRE_SQL = """
SELECT nullif(lower(regexp_replace(b.genre, '^\\s+|\\s+$', '', 'g')), '') AS genre,
       CAST(floor(r.review_score) AS BIGINT) AS bucket, count(*) AS reviews
FROM reviews r JOIN books b ON r.book_id = b.book_id
WHERE r.review_score IS NOT NULL
GROUP BY 1, 2
"""

REVIEWS_OF_REMOVED_BOOKS_SQL = """
SELECT b.book_id, b.title, (SELECT count(*) FROM reviews r WHERE r.book_id = b.book_id) AS review_count
FROM books b WHERE b.book_id IN (SELECT book_id FROM delete_requests)
"""
