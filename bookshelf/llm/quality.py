"""Text quality from compression: which of two dictionaries shortens a text more.

One Zstandard dictionary is built from text labelled good, one from text labelled bad. A
text like the good ones comes out smaller with the first. The normalised difference of the
two sizes, with the two compression ratios and the text's length, is turned into a
probability by a logistic curve fitted to labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEATURES = ["difference", "good_ratio", "bad_ratio", "log_length"]


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier: the two dictionaries, and mean, scale and weight of each feature."""

    good: bytes
    bad: bytes
    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]  # the constant comes first
    level: int = 3

    def probability(self, features: np.ndarray) -> np.ndarray:
        x = (features - np.array(self.means)) / np.array(self.scales)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ np.array(self.weights[1:]), -500, 500)))


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=data, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)


def text_features(text: str | None, good: bytes, bad: bytes, level: int) -> tuple[float, float, float, float]:
    """Compressed sizes of a whole text (null: empty) as features that don't grow with its length."""
    data = (text or "").encode()
    a, b = len(_compressor(good, level).compress(data)), len(_compressor(bad, level).compress(data))
    n = max(len(data), 1)
    return (b - a) / (a + b), a / n, b / n, float(np.log1p(len(data)))


def _with_features(texts: DataFrame, good: bytes, bad: bytes, level: int) -> DataFrame:
    """``texts`` (text, label, _hash) as label and features; equal texts count once for each label."""
    def measure(batches):
        for batch in batches:
            rows = [text_features(t.as_py(), good, bad, level) for t in batch.column(0)]
            columns = [pa.array(c, pa.float64()) for c in zip(*rows)] or [pa.array([], pa.float64())] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], names=["_hash", "label", *_FEATURES])

    # Copies are told by their hash after they are measured, so that no text is shuffled.
    return texts.select("text", "_hash", "label").mapInArrow(
        measure, "_hash long, label int, " + ", ".join(f"{c} double" for c in _FEATURES)) \
        .distinct().select("label", *_FEATURES)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; the constant comes first."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                                 x.T @ (y - p) - ridge * w)
        w += change
        if np.abs(change).max() < 1e-8:
            break
    return w


def store_labelled_texts(docs: DataFrame, labels: DataFrame, path: str, documents: int = 40_000) -> None:
    """Store text and label of at most ``documents`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and label; rows with a null are left out. The bound keeps the labels small
    enough to be sent to the documents, of which no text is shuffled however many there are.
    """
    chosen = labels.select("doc_id", "label").dropna().distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(documents)
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").write.parquet(path)


def _draw(rows: DataFrame, n: int) -> DataFrame:
    """The rows with the ``n`` lowest distinct values of ``_hash``; only hashes are moved to find them."""
    last = rows.select("_hash").distinct().orderBy("_hash").limit(n).agg(F.max("_hash")).first()[0]
    return rows.where(F.col("_hash") <= F.lit(last))


def fit_classifier(labelled: DataFrame, passages: int = 3_000, passage_chars: int = 2_000,
                   dictionary_bytes: int = 112_640, fitted_texts: int = 20_000,
                   level: int = 3) -> CompressionClassifier:
    """Fit on ``labelled`` (text, label 0 or 1); rows with a null in either are left out.

    Equal texts and equal passages count once. Half of the texts, by a hash, give the
    dictionaries: at most ``passages`` passages of ``passage_chars`` characters for each label,
    drawn by hash from anywhere in the texts. At most ``fitted_texts`` whole texts of the other half fit the
    curve. These bounds limit the sample for fitting alone; every text can be scored. A label
    without enough text for a dictionary gets a plain one made of that text, and without any
    labelled rows every score is 0.5.
    """
    texts = labelled.select("text", F.col("label").cast("int").alias("label")).dropna() \
        .withColumn("_hash", F.xxhash64("text"))
    dictionaries = []
    for label in (1, 0):
        pieces = texts.where((F.col("label") == label) & (F.col("_hash") % 2 == 0)) \
            .select(F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{passage_chars}}}"), F.lit(0))).alias("p")) \
            .withColumn("_hash", F.xxhash64("p"))
        sample = [r.p.encode() for r in _draw(pieces, passages).distinct().orderBy("_hash", "p").collect()]
        try:
            dictionaries.append(zstandard.train_dictionary(dictionary_bytes, sample).as_bytes())
        except zstandard.ZstdError:  # too little text
            dictionaries.append(b"".join(sample)[:dictionary_bytes])
    good, bad = dictionaries
    rows = _with_features(_draw(texts.where(F.col("_hash") % 2 != 0), fitted_texts), good, bad, level)
    rows = np.array(rows.collect(), float).reshape(-1, 1 + len(_FEATURES))
    if not len(rows):
        return CompressionClassifier(good, bad, (0.0,) * 4, (1.0,) * 4, (0.0,) * 5, level)
    x, y = rows[:, 1:], rows[:, 0]
    means, scales = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1.0)
    weights = _logistic((x - means) / scales, y)
    return CompressionClassifier(good, bad, tuple(means.tolist()), tuple(scales.tolist()), tuple(weights.tolist()),
                                 level)


def quality_score(text: Column, model: CompressionClassifier) -> Column:
    """Probability, from 0 to 1, that a whole text (null: empty) is good."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([text_features(t.as_py(), model.good, model.bad, model.level) for t in texts], float)
        return pa.array(model.probability(rows.reshape(-1, len(_FEATURES))))

    return score(text)


def drop_low_quality(docs: DataFrame, model: CompressionClassifier, threshold: float) -> DataFrame:
    """The documents whose text scores ``threshold`` or more, with their columns as they are."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(F.struct(*columns).alias("_doc"), quality_score(F.col("text"), model).alias("_score")) \
        .where(F.col("_score") >= threshold).select("_doc.*")
