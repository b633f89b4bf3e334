"""Replay of the interleaved change log (adds, patches, removals) over the catalogue.

Replaying requests one at a time in receipt order is equivalent to a few
set-oriented steps, because every request touches one book and ids are never
reused:

1. Accepted adds get ids in (received_at, seq) order, consecutive above the
   largest stored id; no other request changes those ids.
2. A book exists from its creation (stored books: from the start) until the
   first removal received after that creation.
3. A patch applies when its body is valid and it falls inside that lifetime;
   each column then takes the value of the latest applied patch naming it.

Every step is a join or aggregate keyed by ``book_id``, so the work spreads over
the cluster and a heavily changed book is folded by partial aggregation.
Order keys are ``struct(received_at, seq)``; stored books have a null creation
key, meaning "before every request".
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookshelf.operators.changes import (
    apply_column_values, largest_book_id, latest_column_values, with_new_ids,
)
from bookshelf.operators.listing import BOOK_COLUMNS
from bookshelf.operators.requests import (
    OK, decoded_book_requests, decoded_patch_requests, distinct_requests, patch_status,
)
from bookshelf.schemas import BOOK_TEXT_COLUMNS


class ChangeLog:
    """The three request tables of one change log, decoded once and shared by all outputs."""

    def __init__(self, books: DataFrame, book_requests: DataFrame, patch_requests: DataFrame,
                 delete_requests: DataFrame, until: datetime | None = None):
        if until is not None:
            cut = F.col("received_at") <= F.lit(until)
            book_requests = book_requests.where(cut)
            patch_requests = patch_requests.where(cut)
            delete_requests = delete_requests.where(cut)
        self.books = books.select(*BOOK_COLUMNS)
        self.adds = decoded_book_requests(book_requests)
        self.patches = decoded_patch_requests(patch_requests)
        self.deletes = distinct_requests(delete_requests).select("seq", "received_at", "book_id")
        self._first_new_id = largest_book_id(books) + 1
        self._inserted = None

    def inserted(self) -> DataFrame:
        """Accepted adds with their new ids, numbered once per change log."""
        if self._inserted is None:
            accepted = self.adds.where(F.col("status") == OK)
            self._inserted = with_new_ids(accepted, self._first_new_id)
        return self._inserted

    def creations(self) -> DataFrame:
        """Every book that ever exists: book_id, creation key, creation time, initial values."""
        stored = self.books.select("book_id", F.lit(None).cast("timestamp").alias("created_at"),
                                   F.lit(None).cast("bigint").alias("created_seq"), *BOOK_COLUMNS[1:])
        added = self.inserted().select("book_id", F.col("received_at").alias("created_at"),
                                       F.col("seq").alias("created_seq"), *BOOK_COLUMNS[1:])
        return stored.unionByName(added)

    def _events(self) -> DataFrame:
        patches = self.patches.select(F.lit("patch").alias("kind"), "seq", "received_at", "book_id",
                                      "content_status", *[f"{c}_set" for c in BOOK_TEXT_COLUMNS],
                                      *BOOK_TEXT_COLUMNS)
        deletes = self.deletes.select(F.lit("delete").alias("kind"), "seq", "received_at", "book_id")
        return patches.unionByName(deletes, allowMissingColumns=True)

    def timeline(self) -> DataFrame:
        """Patches and removals with the lifetime of the book they name.

        Adds ``exists``: the book exists when the request is replayed, and
        ``removed_at``/``removed_seq``: the key of the removal that ends the book.
        """
        created = self.creations().select("book_id", "created_at", "created_seq", F.lit(True).alias("_known"))
        events = self._events().join(created, "book_id", "left")
        key = F.struct("received_at", "seq")
        after_creation = F.col("_known").isNotNull() & (
            F.col("created_at").isNull() | (key > F.struct(F.col("created_at"), F.col("created_seq"))))
        events = events.withColumn("_after", after_creation)
        removal = events.where((F.col("kind") == "delete") & F.col("_after")).groupBy("book_id").agg(
            F.min(key).alias("_removal"))
        events = events.join(removal, "book_id", "left")
        before_removal = F.col("_removal").isNull() | (key < F.col("_removal"))
        return events.withColumn(
            "exists",
            F.col("_after") & (before_removal | ((F.col("kind") == "delete") & (key == F.col("_removal")))),
        ).withColumn("removed_at", F.col("_removal.received_at")) \
         .withColumn("removed_seq", F.col("_removal.seq")) \
         .drop("_after", "_known", "_removal")

    def applied_patches(self, timeline: DataFrame | None = None) -> DataFrame:
        timeline = self.timeline() if timeline is None else timeline
        return timeline.where((F.col("kind") == "patch") & F.col("exists") & (F.col("content_status") == OK))

    def removals(self, timeline: DataFrame | None = None) -> DataFrame:
        """book_id and removal time of every book a removal ended."""
        timeline = self.timeline() if timeline is None else timeline
        return timeline.where((F.col("kind") == "delete") & F.col("exists")) \
            .select("book_id", F.col("received_at").alias("removed_at"), F.col("seq").alias("removed_seq"))

    def final_books(self) -> DataFrame:
        """The catalogue after the whole log."""
        timeline = self.timeline().cache()
        alive = self.creations().join(self.removals(timeline).select("book_id"), "book_id", "left_anti")
        latest = latest_column_values(self.applied_patches(timeline))
        return apply_column_values(alive.select(*BOOK_COLUMNS), latest)

    def outcomes(self) -> DataFrame:
        """The outcome of every add, change and removal request at its turn."""
        adds = self.adds.select("seq", "received_at", "status")
        ids = self.inserted().select("seq", F.col("book_id").alias("_new_id"))
        add_rows = adds.join(ids, "seq", "left").select(
            F.lit("book").alias("kind"), "seq", "received_at", F.col("_new_id").alias("book_id"),
            F.col("status").alias("outcome"))
        timeline = self.timeline()
        change_rows = timeline.select(
            "kind", "seq", "received_at", "book_id",
            F.when(F.col("kind") == "patch", patch_status(F.col("content_status"), F.col("exists")))
             .when(F.col("exists"), F.lit(OK)).otherwise(F.lit("not_found")).alias("outcome"))
        return add_rows.unionByName(change_rows)

    def versions(self) -> DataFrame:
        """Every version of every book: its start, each applied patch, and where it ended."""
        timeline = self.timeline().cache()
        creations = self.creations()
        firsts = creations.select(
            "book_id", F.col("created_at").alias("valid_from"), F.col("created_seq").alias("_seq"),
            F.lit(0).alias("_is_patch"),
            *[F.lit(True).alias(f"{c}_set") for c in BOOK_TEXT_COLUMNS], *BOOK_TEXT_COLUMNS)
        patches = self.applied_patches(timeline).select(
            "book_id", F.col("received_at").alias("valid_from"), F.col("seq").alias("_seq"),
            F.lit(1).alias("_is_patch"), *[f"{c}_set" for c in BOOK_TEXT_COLUMNS], *BOOK_TEXT_COLUMNS)
        rows = firsts.unionByName(patches)
        ordered = Window.partitionBy("book_id").orderBy("_is_patch", "valid_from", "_seq")
        running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        filled = [F.last(F.when(F.col(f"{c}_set"), F.struct(F.col(c).alias("v"))), ignorenulls=True)
                  .over(running)["v"].alias(c) for c in BOOK_TEXT_COLUMNS]
        removed = self.removals(timeline)
        versions = rows.select(
            "book_id", "valid_from",
            F.row_number().over(ordered).cast("int").alias("version"),
            F.lead("valid_from").over(ordered).alias("_next"),
            *filled,
        ).join(removed, "book_id", "left")
        is_last = F.col("_next").isNull()
        return versions.select(
            "book_id", "version", "valid_from",
            F.when(is_last, F.col("removed_at")).otherwise(F.col("_next")).alias("valid_to"),
            (is_last & F.col("removed_at").isNotNull()).alias("removed"),
            *BOOK_TEXT_COLUMNS)


def catalogue_log_replay(books, book_requests, patch_requests, delete_requests) -> DataFrame:
    """The catalogue after replaying every distinct add, change and removal in receipt order."""
    return ChangeLog(books, book_requests, patch_requests, delete_requests).final_books()


def replay_request_outcomes(books, book_requests, patch_requests, delete_requests) -> DataFrame:
    """The outcome each add, change and removal request gets at its turn in the replay."""
    return ChangeLog(books, book_requests, patch_requests, delete_requests).outcomes()


def books_as_of(books, book_requests, patch_requests, delete_requests, at: datetime) -> DataFrame:
    """The catalogue after replaying exactly the requests received at or before ``at``.

    New ids depend only on earlier adds, so the ids match those of the full replay.
    """
    return ChangeLog(books, book_requests, patch_requests, delete_requests, until=at).final_books()


def book_versions(books, book_requests, patch_requests, delete_requests) -> DataFrame:
    """The full version history of every book over the replayed log."""
    return ChangeLog(books, book_requests, patch_requests, delete_requests).versions()


def books_change_feed(books: DataFrame, after: DataFrame) -> DataFrame:
    """Row-level differences between two catalogues, matched on book_id.

    Values compare exactly; null equals null and differs from the empty string.
    """
    before = books.select("book_id", *[F.col(c).alias(f"_b_{c}") for c in BOOK_TEXT_COLUMNS],
                          F.lit(True).alias("_in_before"))
    now = after.select("book_id", *[F.col(c).alias(f"_a_{c}") for c in BOOK_TEXT_COLUMNS],
                       F.lit(True).alias("_in_after"))
    joined = before.join(now, "book_id", "full_outer")
    same = None
    for c in BOOK_TEXT_COLUMNS:
        eq = F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
        same = eq if same is None else same & eq
    change = F.when(F.col("_in_before").isNull(), "insert") \
              .when(F.col("_in_after").isNull(), "delete") \
              .when(~same, "update")
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "book_id", "change", *[
            F.when(F.col("change") == "delete", F.col(f"_b_{c}")).otherwise(F.col(f"_a_{c}")).alias(c)
            for c in BOOK_TEXT_COLUMNS])
