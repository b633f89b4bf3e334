"""Works that the catalogue lacks, though its authors' captured search answers list them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookshelf.functions.answers import work_titles
from bookshelf.functions.text import normal_form
from bookshelf.operators.authors import latest_captures
from bookshelf.operators.changes import largest_book_id
from bookshelf.operators.listing import BOOK_COLUMNS
from bookshelf.operators.ordering import number_rows
from bookshelf.operators.quality import normalized_titles

WORK = ["norm_author", "norm_title"]


def missing_works(books: DataFrame, work_responses: DataFrame) -> DataFrame:
    """(norm_author, norm_title, author, title) of each listed work that no stored book is.

    Only the latest capture for an author's exact name counts. A work that is listed in several
    spellings is one work, written as the smallest of them.
    """
    authors = books.where(F.col("author").isNotNull()).select(F.col("author").alias("name")).distinct()
    captures = latest_captures(work_responses.join(authors, "name", "left_semi"))
    listed = captures.select(F.col("name").alias("author"), F.explode(work_titles(F.col("body"))).alias("title"))
    works = listed.select("author", "title", normal_form(F.col("author")).alias("norm_author"),
                          normal_form(F.col("title")).alias("norm_title")) \
        .where((F.col("norm_author") != "") & (F.col("norm_title") != "")) \
        .groupBy(*WORK).agg(F.min(F.struct("author", "title")).alias("_written"))
    return works.join(normalized_titles(books), WORK, "left_anti").select(*WORK, "_written.*")


def fill_catalogue_gaps(books: DataFrame, work_responses: DataFrame) -> DataFrame:
    """The stored books and one new book, without summary and genre, for each missing work.

    New ids follow the largest stored one, by normal author and title. Filling the result again adds nothing.
    """
    new = number_rows(missing_works(books, work_responses), WORK, name="book_id", start=largest_book_id(books) + 1)
    return books.select(*BOOK_COLUMNS).unionByName(
        new.withColumns({"summary": F.lit(""), "genre": F.lit("")}).select(*BOOK_COLUMNS))
