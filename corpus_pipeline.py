"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base), where ``docs`` has the columns of ``documents`` and ``base`` is
the folder of all tables, and returns a DataFrame for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookshelf.llm import mixing, packing, privacy, quality, queries, simhash
from bookshelf.llm.tokens import tokenizer_file
from bookshelf.session import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, queries.quality_model(spark, base), threshold=0.7)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, new_work_dir(spark, "near-duplicates"), shingle_words=4, max_bits=4)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Generalise personal data, and give each text's new length."""
    return privacy.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Read small sources up to twice, for a flatter mix, and store all in mixed order; every document stays."""
    return mixing.mix_sources(docs, mixing.count_words, target_entropy=0.95, max_repeats=2.0) \
        .repartitionByRange("place").sortWithinPartitions("place").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences of at most 2048 ids: sequence_id, length, doc_ids and ids (16-bit values)."""
    return packing.pack_documents(docs, new_work_dir(spark, "pieces"), tokenizer_file(), end_id=0, capacity=2048,
                                  id_bytes=2)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Take ``documents`` through all stages; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
