"""The corpus jobs as functions of (spark, base), where ``base`` is a folder of Parquet tables."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookshelf.llm import chunking, katz, mixing, nearest, packing, privacy, quality, repeats, simhash, token_files, urls, whitening
from bookshelf.llm.blocked_terms import BLOCKED_TERMS
from bookshelf.llm.neighbours import map_with_next
from bookshelf.llm.stored import stored
from bookshelf.llm.tokens import tokenizer_file
from bookshelf.session import new_work_dir


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    # Local Python workers find this package where the driver found it; a cluster has it installed.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token-id files, read them back and list where each document stands."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base, "documents"), path, tokenizer_file(), end_id=2)
    docs = token_files.read_token_files(spark, path)
    return docs.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens and list where each piece lies."""
    path = new_work_dir(spark, "pieces")
    packing.cut_documents(read_table(spark, base, "documents"), tokenizer_file(), end_id=0, capacity=2048) \
        .withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    return packing.pack_pieces(spark.read.parquet(path), 2048)


def _fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: a checksum of its id, written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def quality_model(spark: SparkSession, base: str) -> quality.CompressionClassifier:
    """The quality classifier, fitted to a sample of the labelled documents outside the held-out fold."""
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    path = new_work_dir(spark, "labelled-texts")
    quality.store_labelled_texts(read_table(spark, base, "documents"), labels.where(_fold(F.col("doc_id"), 4) != 2), path)
    return quality.fit_classifier(spark.read.parquet(path))


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents for quality; a fold of the labels is held out to measure the scores."""
    score = quality.quality_score(F.col("text"), quality_model(spark, base))
    return read_table(spark, base, "documents").select(
        "doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint all documents and an edit of each, and measure how much they share.

    The edit keeps the first half of a document and goes on with the start of the next one. It
    shows that a fingerprint still finds a text of which half was replaced.
    """
    last: dict[str, dict[int, int]] = {}  # the next document is the one that comes after

    def compare(doc_id: int | None, text: str, following: str) -> tuple:
        own = last.get(text) or chunking.fingerprint(text)
        after = chunking.fingerprint(following)
        last.clear()
        last[following] = after
        half = len(text) // 2
        edited_text = text[:len(text) - half] + following[:half]
        edited = chunking.fingerprint(edited_text)
        return (doc_id, len(text), hashlib.sha256(edited_text.encode()).hexdigest(), chunking.fingerprint_text(own),
                chunking.fingerprint_text(edited), chunking.containment(own, edited), chunking.containment(own, after))

    return map_with_next(read_table(spark, base, "documents"), compare,
                         "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprints of all documents, and the group of near duplicates each one is in."""
    path = new_work_dir(spark, "fingerprints")
    read_table(spark, base, "documents").select(
        "doc_id", simhash.fingerprint_column(F.col("text"), 4).alias("fingerprint")).write.parquet(path)
    return simhash.duplicate_groups(spark.read.parquet(path), 4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth embedding."""
    vectors = nearest.whole_vectors(read_table(spark, base, "embeddings"), "vec_id", "embedding", 256)
    return nearest.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


URL_RULES = [
    urls.Rule("net", "/", urls.BLOCK), urls.Rule("example.net", "/en/", urls.ALLOW),
    urls.Rule("example.com", "/de/", urls.BLOCK), urls.Rule("org", "/fr/", urls.ALLOW),
]


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Block or allow every page's URL, by rule or by the words in its host and path."""
    pages = read_table(spark, base, "pages")
    words = pages.select(F.explode(urls.page_words(F.col("html"))).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    path = new_work_dir(spark, "word-counts")
    words.write.parquet(path)
    hosts = urls.host_words(pages.select(urls.host_of(F.col("url")).alias("host")), spark.read.parquet(path),
                            BLOCKED_TERMS)
    path = new_work_dir(spark, "host-words")
    hosts.write.parquet(path)
    labelled = stored(pages.select("page_id", "url", urls.text_label(F.col("html"), BLOCKED_TERMS).alias("by_text")),
                      "page-labels")
    return urls.judge_urls(labelled, spark.read.parquet(path), URL_RULES, BLOCKED_TERMS, "by_text")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """The order in which a flatter mix of sources reads all documents, small sources more than once."""
    docs = read_table(spark, base, "documents")
    mixed = mixing.mix_sources(docs, mixing.count_words, target_entropy=0.95, max_repeats=4.0)
    return mixed.select("doc.doc_id", "doc.source", "epoch", "place")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Where personal data stands in all documents: by its form, and by terms that reveal it."""
    docs = read_table(spark, base, "documents")
    found = privacy.find_identifiers(docs, F.col("doc_id"))
    spans = privacy.all_spans(found, privacy.term_places(docs, privacy.revealing_terms(found, docs)))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(F.col("kept").alias("doc_id"), *map(count, privacy.PATTERNS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("all").alias("spans"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a backoff model of up to three words, trained on four of five folds."""
    return katz.score_texts(read_table(spark, base, "documents"), _fold(F.col("doc_id"), 5) == 1, order=3)


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's values for the first 32 principal components, each of variance 1; a row for each."""
    vectors = whitening.whole_vectors(read_table(spark, base, "embeddings"), "vec_id", "embedding", 64, 1_000_000)
    found, fits = whitening.whiten(vectors, 32)
    return found.select("vec_id", "size", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened")) \
        .join(F.broadcast(fits), "size").select(
            "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", F.col("col").alias("whitened"),
            F.get("explained", F.col("pos")).alias("explained"), "identity_error")


def texts_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the passages of 13 words or more that an earlier one has, as checksums."""
    left = repeats.remove_repeats(read_table(spark, base, "documents"), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
