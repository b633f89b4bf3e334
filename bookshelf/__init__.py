"""bookshelf: book-catalogue analytics and maintenance jobs on Apache Spark.

The library answers the questions a book-catalogue service answers one request at a
time -- mean scores, top books, review listings, validated inserts, patches and
removals, author enrichment -- as DataFrame jobs over whole tables of stored rows
and logged requests.
"""

__all__ = ["schemas", "session"]
