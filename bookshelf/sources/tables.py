"""Table scans with declared schemas, and the sinks the jobs write to.

Every read names its schema, so a file with an unexpected shape fails at scan time
instead of being silently reinterpreted. Every write goes to a new location: a plan
that overwrote one of its own inputs would destroy the data it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bookshelf import schemas
from bookshelf.session import path_exists


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_payloads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read request payloads delivered as JSON Lines; ``body`` stays raw text."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


# Microseconds and the zone are written out, so that no time is cut or shifted on the way.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_request_lines(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Requests delivered as JSON Lines, and the lines (``line``) that can't be read, as they came."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable", "timestampFormat": TIME_FORMAT}
    declared = StructType([*schema.fields, StructField("_unreadable", StringType())])
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.from_json("value", declared, options).alias("r"))
    readable = F.col("r._unreadable").isNull() & F.col("r.seq").isNotNull() & F.col("r.received_at").isNotNull()
    return lines.where(readable).select("r.*").drop("_unreadable"), lines.where(~readable).select("line")


class Tables:
    """Lazy access to the named tables of one catalogue folder.

    ``Tables(spark, base)["books"]`` scans ``base/books.parquet`` with the declared
    schema. Nothing is read until a plan runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.path(name), schemas.TABLES[name])


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path)).rstrip("/")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> str:
    """Persist a table to ``path``.

    The default refuses to replace an existing folder, and any mode refuses a
    target that the plan itself reads from.
    """
    spark = df.sparkSession
    target = _qualified(spark, path)
    for source in df.inputFiles():
        source = _qualified(spark, source)
        if source == target or source.startswith(target + "/"):
            raise ValueError(f"refusing to write {path}: the plan reads from it")
    df.write.mode(mode).format(fmt).save(path)
    return path


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write result rows as JSON Lines, keeping null fields as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def archive_requests(spark: SparkSession, requests: DataFrame, path: str) -> None:
    """Append raw request rows to an audit table, skipping any seq already archived.

    Rerunning over the same input adds nothing: rows whose ``seq`` the archive
    already holds are removed by an anti join before the append.
    """
    fresh = requests.dropDuplicates(["seq"])
    if path_exists(spark, path):
        existing = spark.read.schema(requests.schema).parquet(path).select("seq")
        fresh = fresh.join(existing, "seq", "left_anti")
    fresh.write.mode("append").parquet(path)
