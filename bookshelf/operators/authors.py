"""Author enrichment from captured answers of two outside services.

A lookup asks for an author's best-known work (from a book-search service) and
a short summary (from an encyclopedia). The services are not called here: their
answers are captured elsewhere into ``work_responses`` and ``summary_responses``
and these operators answer whole tables of lookups from the latest capture per
name. Names are matched byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookshelf.functions.answers import author_summary, known_work
from bookshelf.functions.text import normal_form, utc_day
from bookshelf.operators.as_of import latest_before
from bookshelf.operators.listing import review_scores
from bookshelf.operators.ordering import top_k
from bookshelf.operators.requests import distinct_requests

# Endpoints of the two outside services and the fixed query of the encyclopedia request.
WORK_SEARCH_URL = "https://openlibrary.org/search.json?author="
SUMMARY_API_URL = "https://en.wikipedia.org/w/api.php"
SUMMARY_QUERY = "action=query&format=json&titles={name}&prop=extracts&exintro=true&explaintext=true"

OK, MISSING_NAME, NO_RESPONSE, BAD_RESPONSE = "ok", "missing_name", "no_response", "bad_response"


def lookup_names(author_lookups: DataFrame) -> DataFrame:
    """Distinct names asked for; all null names form one row."""
    return author_lookups.select("name").distinct()


def author_fetch_list(author_lookups: DataFrame) -> DataFrame:
    """Per distinct name: the two outside requests to make, or why none.

    The search URL replaces spaces with '+' and leaves the rest of the name as
    is; the encyclopedia request form-encodes the name as UTF-8.
    """
    prefix, suffix = SUMMARY_QUERY.split("{name}")
    missing = F.col("name").isNull()
    return lookup_names(author_lookups).select(
        "name",
        F.when(missing, MISSING_NAME).otherwise(OK).alias("status"),
        F.when(~missing, F.concat(F.lit(WORK_SEARCH_URL), F.replace(F.col("name"), F.lit(" "), F.lit("+"))))
         .alias("work_url"),
        F.when(~missing, F.concat(F.lit(SUMMARY_API_URL + "?" + prefix), F.url_encode("name"), F.lit(suffix)))
         .alias("summary_url"),
    )


def latest_captures(responses: DataFrame) -> DataFrame:
    """Per name, the body and time of its latest capture (rows tied on time are identical)."""
    return responses.groupBy("name").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("body", "fetched_at").alias("body"))


def known_work_extraction(work_responses: DataFrame) -> DataFrame:
    """Per name: the title of the first search hit in its latest capture, and a status."""
    answer = known_work(F.col("body"))
    return latest_captures(work_responses).select(
        "name", "fetched_at", answer["value"].alias("known_work"), answer["status"].alias("status"))


def author_summary_extraction(summary_responses: DataFrame) -> DataFrame:
    """Per name: the extract of the first page in its latest capture, and a status."""
    answer = author_summary(F.col("body"))
    return latest_captures(summary_responses).select(
        "name", "fetched_at", answer["value"].alias("summary"), answer["status"].alias("status"))


def author_answers(work_responses: DataFrame, summary_responses: DataFrame) -> DataFrame:
    """Per captured name: known work, summary and the combined status.

    Names captured by only one service get 'no_response'.
    """
    return combine_answers(known_work_extraction(work_responses), author_summary_extraction(summary_responses))


def combine_answers(works: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join per-name extractions of the two services into one answer and status per name."""
    works = works.select("name", "known_work", F.col("status").alias("_work_status"))
    summaries = summaries.select("name", "summary", F.col("status").alias("_summary_status"))
    joined = works.join(summaries, "name", "full_outer")
    status = F.when(F.col("_work_status").isNull() | F.col("_summary_status").isNull(), NO_RESPONSE) \
              .when((F.col("_work_status") != OK) | (F.col("_summary_status") != OK), BAD_RESPONSE) \
              .otherwise(OK)
    ok = status == OK
    return joined.select("name", F.when(ok, F.col("known_work")).alias("known_work"),
                         F.when(ok, F.col("summary")).alias("summary"), status.alias("status"))


def answer_for(names: DataFrame, answers: DataFrame, name_col: str = "name") -> DataFrame:
    """Attach answers to a table holding a name column; unanswered names get a status too."""
    joined = names.join(answers.withColumnRenamed("name", "_answer_name"),
                        F.col(name_col) == F.col("_answer_name"), "left")
    status = F.when(F.col(name_col).isNull(), MISSING_NAME) \
              .when(F.col("status").isNull(), NO_RESPONSE).otherwise(F.col("status"))
    return joined.withColumn("status", status).drop("_answer_name")


def author_info(author_lookups: DataFrame, work_responses: DataFrame, summary_responses: DataFrame) -> DataFrame:
    """Answer every distinct looked-up name from the captured answers."""
    answered = answer_for(lookup_names(author_lookups), author_answers(work_responses, summary_responses))
    return answered.select("name", "known_work", "summary", "status")


def author_answers_at_lookup(author_lookups: DataFrame, work_responses: DataFrame,
                             summary_responses: DataFrame) -> DataFrame:
    """Every distinct lookup with what the captures at its time had to say; later ones never count."""
    found = distinct_requests(author_lookups).select("seq", "received_at", "name")
    for responses, extract, service, value in ((work_responses, known_work, "work", "known_work"),
                                               (summary_responses, author_summary, "summary", "summary")):
        time = f"{service}_fetched_at"
        answer = extract(F.col("body"))
        answers = responses.dropDuplicates(["name", "fetched_at"]).select(
            "name", F.col("fetched_at").alias(time), answer["value"].alias(value), answer["status"].alias(f"_{service}_status"))
        found = latest_before(found, answers.select("name", time), "name", "received_at", time) \
            .join(answers, ["name", time], "left")
    statuses = F.col("_work_status"), F.col("_summary_status")
    status = F.when(F.col("name").isNull(), MISSING_NAME).when(statuses[0].isNull() | statuses[1].isNull(), NO_RESPONSE) \
        .when((statuses[0] != OK) | (statuses[1] != OK), BAD_RESPONSE).otherwise(OK)
    return found.withColumn("status", status).select(
        "seq", "received_at", "name", "work_fetched_at", "summary_fetched_at",
        *[F.when(F.col("status") == OK, F.col(c)).alias(c) for c in ("known_work", "summary")], "status")


def authors_to_fetch(author_lookups: DataFrame, books: DataFrame, work_responses: DataFrame,
                     summary_responses: DataFrame) -> DataFrame:
    """Names from lookups and the catalogue that lack a capture from one or both services."""
    candidates = author_lookups.select("name").unionByName(books.select(F.col("author").alias("name"))) \
        .where(F.col("name").isNotNull()).distinct()
    works = work_responses.select("name").distinct().withColumn("_w", F.lit(True))
    summaries = summary_responses.select("name").distinct().withColumn("_s", F.lit(True))
    joined = candidates.join(works, "name", "left").join(summaries, "name", "left")
    return joined.select("name", F.col("_w").isNull().alias("need_work"), F.col("_s").isNull().alias("need_summary")) \
        .where(F.col("need_work") | F.col("need_summary"))


def books_with_author_info(books: DataFrame, work_responses: DataFrame, summary_responses: DataFrame) -> DataFrame:
    """Every book with its author's known work and summary, found by the exact author string."""
    answered = answer_for(books.select("book_id", "title", "author"),
                          author_answers(work_responses, summary_responses), name_col="author")
    return answered.select("book_id", "title", "author", "known_work",
                           F.col("summary").alias("author_summary"), "status")


def author_pages(books: DataFrame, reviews: DataFrame, work_responses: DataFrame,
                 summary_responses: DataFrame) -> DataFrame:
    """One page per author: known work, summary, and the author's books with their mean scores.

    Spellings with the same normal form are one author. The page is headed by the most common
    spelling, and answered by the most common one that has an answer; ties go by code point.
    """
    spellings = books.where(F.col("author").isNotNull()).groupBy("author").agg(F.count(F.lit(1)).alias("_n"))
    answered = answer_for(spellings, author_answers(work_responses, summary_responses), name_col="author") \
        .withColumn("norm_author", normal_form(F.col("author"))).where(F.col("norm_author") != "")
    place = F.struct(-F.col("_n"), F.col("author"))
    heads = answered.groupBy("norm_author").agg(
        F.min_by("author", place).alias("author"),
        F.min_by(F.struct("known_work", "summary"), F.when(F.col("status") == OK, place)).alias("_answer"))

    scored = books.select("book_id", "title", "genre", normal_form(F.col("author")).alias("norm_author")) \
        .where(F.col("norm_author") != "").join(review_scores(reviews), "book_id", "left")
    shelves = scored.groupBy("norm_author").agg(
        F.array_sort(F.collect_list(F.struct("book_id", "title", "genre", "average_score"))).alias("books"),
        F.coalesce(F.sum("review_count"), F.lit(0)).alias("review_count"),
        F.try_divide(F.sum("score_sum"), F.sum("scored_count")).alias("average_score"))
    return heads.join(shelves, "norm_author").select(
        "norm_author", "author", "_answer.known_work", "_answer.summary", "books", "review_count", "average_score")


def author_lookup_outcomes_daily(author_lookups: DataFrame, work_responses: DataFrame,
                                 summary_responses: DataFrame) -> DataFrame:
    """Per UTC day and answer status: the number of distinct lookups."""
    lookups = distinct_requests(author_lookups).select("seq", "received_at", "name")
    answered = answer_for(lookups, author_answers(work_responses, summary_responses).select("name", "status"))
    return answered.groupBy(utc_day(F.col("received_at")).alias("day"), "status") \
        .agg(F.count(F.lit(1)).alias("lookups"))


def top_requested_authors(author_lookups: DataFrame, k: int = 10) -> DataFrame:
    """The k names asked for most often (distinct requests), ties by name."""
    counts = distinct_requests(author_lookups).where(F.col("name").isNotNull()) \
        .groupBy("name").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.desc("requests"), F.asc("name")], k).select("rank", "name", "requests")


def known_works_not_in_catalogue(books: DataFrame, work_responses: DataFrame) -> DataFrame:
    """Catalogue authors whose best-known work matches none of their catalogued titles."""
    authors = books.where(F.col("author").isNotNull()).groupBy("author") \
        .agg(F.count(F.lit(1)).alias("catalogue_books"))
    works = known_work_extraction(work_responses).where(F.col("status") == OK) \
        .select(F.col("name").alias("author"), "known_work") \
        .withColumn("_norm", normal_form(F.col("known_work"))) \
        .where(F.col("_norm").isNotNull() & (F.col("_norm") != ""))
    titles = books.where(F.col("author").isNotNull()).select(
        "author", normal_form(F.col("title")).alias("_norm")).distinct()
    unmatched = works.join(authors, "author", "inner").join(titles, ["author", "_norm"], "left_anti")
    return unmatched.select("author", "known_work", "catalogue_books")


# Reference SQL (DuckDB dialect) for the reports that need no answer decoding.

TOP_REQUESTED_AUTHORS_SQL = """
WITH counts AS (
  SELECT name, count(DISTINCT seq) AS requests FROM author_lookups WHERE name IS NOT NULL GROUP BY name
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, name) AS INTEGER) AS rank, name, requests
FROM counts ORDER BY rank LIMIT 10
"""

AUTHORS_TO_FETCH_SQL = """
WITH candidates AS (
  SELECT name FROM author_lookups WHERE name IS NOT NULL
  UNION SELECT author FROM books WHERE author IS NOT NULL
)
SELECT c.name,
       c.name NOT IN (SELECT name FROM work_responses) AS need_work,
       c.name NOT IN (SELECT name FROM summary_responses) AS need_summary
FROM candidates c
WHERE c.name NOT IN (SELECT name FROM work_responses) OR c.name NOT IN (SELECT name FROM summary_responses)
"""
