"""Streaming reads of the request log and an append-only upsert log for job state.

A request table is a folder (or a single file) of Parquet files that grows as
new files land. ``stream_table`` reads it with its declared schema, oldest file
first. ``UpsertLog`` keeps a keyed table current without rewriting it: each
micro-batch writes its changed rows to a folder named after the batch id, and
readers take the row of the latest batch per key. A batch replayed after a
failure skips a folder that was completed and otherwise appends to it, never
deleting anything; its rows are the same, so readers drop the repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookshelf import schemas
from bookshelf.session import is_complete, path_exists

BATCH_COLUMN = "batch_id"


def table_glob(path: str) -> str:
    """A glob naming exactly ``path``; the file source lists a glob's files without
    taking the last component for a folder, so this works for a single file too."""
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}"


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of one table, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_glob(path))


def stream_request_table(spark: SparkSession, base: str, name: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, f"{base.rstrip('/')}/{name}.parquet", schemas.TABLES[name], max_files_per_trigger)


class UpsertLog:
    """A keyed table kept as one folder of changed rows per micro-batch."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        append_batch(rows, self.path, batch_id)

    def read_all(self, spark: SparkSession, schema: StructType) -> DataFrame:
        full = StructType(list(schema.fields) + [schemas.batch_field()])
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(self.path)

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The latest row per key over all batches written so far."""
        rows = self.read_all(spark, schema)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = F.max_by(F.struct(*values), BATCH_COLUMN).alias("_row")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its own folder.

    A replayed batch whose folder is complete writes nothing; one whose earlier
    attempt stopped part way appends the same rows again, and readers drop
    the repeats by key.
    """
    target = f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    if not is_complete(rows.sparkSession, target):
        rows.write.mode("append").parquet(target)


def read_batches(spark: SparkSession, path: str, schema: StructType, key: list[str]) -> DataFrame:
    """Every row appended by ``append_batch`` under ``path``, one per ``key``, without the batch column."""
    full = StructType(list(schema.fields) + [schemas.batch_field()])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames()).dropDuplicates(key)
