"""Text quality by compression.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad.  A text that the good dictionary compresses better reads like
the good ones.  The difference of the two sizes, relative to the text's length,
is calibrated to a probability on labelled texts that neither dictionary saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.llm.common import table

#: Labelled texts of each class that the fit reads (half for the dictionaries,
#: half to calibrate), and the size of a dictionary in bytes.
FIT_TEXTS, DICTIONARY_BYTES = 2000, 110_000

#: Texts with a score of at least this count as good.
CUT = 0.3


def _features(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: 1, the normalised size difference, the size under the good dictionary, and their squares."""
    packers = [zstandard.ZstdCompressor(level=3, dict_data=d, write_content_size=False, write_dict_id=False)
               for d in (zstandard.ZstdCompressionDict(good), zstandard.ZstdCompressionDict(bad))]
    raw = [t.encode("utf-8", "replace") for t in texts]
    length = np.array([max(len(r), 1) for r in raw], dtype=float)
    sizes = [np.array([len(p.compress(r)) for r in raw], dtype=float) if raw else np.zeros(0) for p in packers]
    diff, ratio = (sizes[1] - sizes[0]) / length, sizes[0] / length
    return np.column_stack([np.ones(len(raw)), diff, ratio, diff * diff, ratio * ratio, diff * ratio,
                            np.log(length), np.log(length) * ratio])


class CompressionClassifier:
    """Two dictionaries and the weights that turn compressed sizes into a probability."""

    def __init__(self, good: bytes, bad: bytes, scale: np.ndarray, weights: np.ndarray):
        self.good, self.bad, self.scale, self.weights = good, bad, scale, weights

    @classmethod
    def fit(cls, good: list[str], bad: list[str]) -> CompressionClassifier:
        """Fit on labelled texts; with too few of a class its texts themselves serve as dictionary."""
        books = [_dictionary(half) for half in (good[::2], bad[::2])]
        x = _features(good[1::2] + bad[1::2], *books)
        y = np.array([1.0] * len(good[1::2]) + [0.0] * len(bad[1::2]))
        scale = np.maximum(np.abs(x).max(axis=0, initial=0.0), 1e-9)
        x = x / scale
        w = np.zeros(x.shape[1])
        for _ in range(30):  # Newton steps of a lightly smoothed logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            h = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(len(w))
            w = w + np.linalg.solve(h, x.T @ (y - p) - 1e-3 * w)
        return cls(*books, scale, w)

    def score(self, texts: list[str]) -> np.ndarray:
        x = _features(texts, self.good, self.bad) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _dictionary(texts: list[str]) -> bytes:
    samples = [t.encode("utf-8", "replace") for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"no labelled text"


def fit_classifier(labelled: DataFrame, text: str = "text", label: str = "label",
                   identity: str = "doc_id", per_class: int = FIT_TEXTS) -> CompressionClassifier:
    """Fit on ``per_class`` texts of each label (1 good, 0 bad), drawn by a hash of their ids.

    That bound is all the driver ever holds.  NULL labels and texts are left out.
    """
    def sample(value: int) -> list[str]:
        rows = (labelled.filter((F.col(label) == value) & F.col(text).isNotNull())
                .orderBy(F.xxhash64(F.col(identity)), text).select(text).limit(per_class))
        return [r[0] for r in rows.toLocalIterator()]

    return CompressionClassifier.fit(sample(1), sample(0))


def with_scores(docs: DataFrame, model: CompressionClassifier, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each text is good; NULL text counts as empty, and empty texts are scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score([t or "" for t in batch]))

    return docs.withColumn(into, F.pandas_udf(score, "double")(F.col(text)))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold of documents that no fit may learn from; NULL ids are held out too."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; labels of the held-out fold are never read."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    labels = table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    chosen = (labels.filter(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
              .withColumn("_turn", F.xxhash64("doc_id")))
    few = chosen.filter("label = 1").orderBy("_turn", "doc_id").limit(FIT_TEXTS).union(
        chosen.filter("label = 0").orderBy("_turn", "doc_id").limit(FIT_TEXTS))
    model = fit_classifier(docs.join(few.drop("_turn"), "doc_id"))
    return with_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= CUT, 1).otherwise(0).alias("predicted"))
