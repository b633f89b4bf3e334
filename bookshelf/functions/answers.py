"""Extraction of the two values an author lookup returns from captured answers.

A book-search answer gives the author's best-known work: the ``title`` of the
first hit in ``docs``. An encyclopedia answer gives the author's summary: the
``extract`` of the first page of ``query.pages`` in document order. Both run
inside Spark tasks on Arrow batches and return ``(value, status)``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from bookshelf.functions.jsonbody import Number, as_text, parse_standard, to_frame

# Literal answer when the encyclopedia has no page content for a name.
SUMMARY_NOT_FOUND = "Summary not found."
# Literal answer when the first search hit carries no title.
UNKNOWN_WORK = "Unknown"

OK, BAD = "ok", "bad_response"

ANSWER = StructType([StructField("value", StringType()), StructField("status", StringType())])


def search_hits(body):
    """The hits of one captured book-search answer, the first an object; None for a bad response."""
    ok, top = parse_standard(body)
    if not ok:
        return None
    if not isinstance(top, (dict, list, str)):
        return None
    if "docs" not in top:
        return []
    if not isinstance(top, dict):  # it names docs but can't hold them
        return None
    docs = top["docs"]
    if not isinstance(docs, (list, dict, str)):
        return None
    if len(docs) == 0:
        return []
    if not isinstance(docs, list) or not isinstance(docs[0], dict):
        return None
    return docs


def known_work_of(body):
    """(known_work, status) from one captured book-search answer."""
    hits = search_hits(body)
    if hits is None:
        return None, BAD
    if not hits:
        return None, OK
    if "title" not in hits[0]:
        return UNKNOWN_WORK, OK
    return as_text(hits[0]["title"]), OK


def work_titles_of(body):
    """The titles of all hits that have one, from one captured book-search answer."""
    return [as_text(hit["title"]) for hit in search_hits(body) or []
            if isinstance(hit, dict) and isinstance(hit.get("title"), str)]


def summary_of(body):
    """(summary, status) from one captured encyclopedia answer."""
    ok, top = parse_standard(body)
    if not ok or not isinstance(top, dict):
        return None, BAD
    query = top.get("query")
    if not isinstance(query, dict) or not isinstance(query.get("pages"), dict):
        return None, BAD
    pages = query["pages"]
    if not pages:
        return SUMMARY_NOT_FOUND, OK
    page = next(iter(pages.values()))
    if isinstance(page, dict) and page:
        if "extract" not in page:
            return None, BAD
        return as_text(page["extract"]), OK
    if not page or (isinstance(page, Number) and float(page.text) == 0):
        return SUMMARY_NOT_FOUND, OK
    return None, BAD


def _answer_udf(extract):
    @pandas_udf(ANSWER)
    def run(bodies: pd.Series) -> pd.DataFrame:
        rows = []
        for body in bodies:
            value, status = extract(body)
            rows.append({"value": value, "status": status})
        return to_frame(rows, ANSWER)

    return run


_known_work = _answer_udf(known_work_of)
_summary = _answer_udf(summary_of)


@pandas_udf(ArrayType(StringType()))
def _work_titles(bodies: pd.Series) -> pd.Series:
    return pd.Series([work_titles_of(body) for body in bodies], dtype="object")


def known_work(body: Column) -> Column:
    """Struct ``(value, status)``: the best-known work from a book-search answer."""
    return _known_work(body)


def work_titles(body: Column) -> Column:
    """The titles of all works that a book-search answer lists; none for a bad response."""
    return _work_titles(body)


def author_summary(body: Column) -> Column:
    """Struct ``(value, status)``: the author summary from an encyclopedia answer."""
    return _summary(body)
