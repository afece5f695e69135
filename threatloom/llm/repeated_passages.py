"""Removal of passages that repeat across documents.

Two rounds of digests find the repeats.  First come runs of eight words, at sampled
places only: of any 50 consecutive words at least one such place lies inside, and equal
words have equal places.  Runs that one document alone holds are dropped there, which is
nearly all of them.  Around the places that are left, every window of 50 words is named
by a digest.  A window with more than one document is a repeat, and neighbouring ones
join to maximal repeats.

A run or window only ever keeps its least document, so a passage found in very many
documents is summed on the map side and never gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.llm.common import in_pieces, saved, table, words

#: Words in a repeat, and in a sampled run.
WINDOW, TOP = 50, 8

_NONE = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs(w: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """Digests of all runs of 1, 2, 4, ... ``longest`` words, by their first word."""
    found, size = {1: _mixed(w)}, 1
    while size < longest:
        h = found[size]
        found[2 * size] = _mixed(h[:-size] * np.uint64(3) + h[size:]) if len(h) > size else h[:0]
        size *= 2
    return found


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of every ``width`` neighbours, by doubling."""
    size, rest = 1, x
    while size * 2 <= width:
        rest, size = pick(rest[:-size], rest[size:]), size * 2
    return pick(rest[:len(rest) - (width - size)], rest[width - size:]) if width > size else rest


def sampled_places(w: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and digests of the sampled runs of texts laid end to end.

    A place is taken when its digest is the least in some 50 words of its text.
    """
    if len(w) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams, span = _runs(w, TOP)[TOP], WINDOW - TOP + 1
    close = np.repeat(ends, np.diff(np.r_[0, ends]))
    least = _sliding(np.minimum(grams, _NONE - np.uint64(1)), span, np.minimum)
    # a window that crosses into the next text takes no place
    least[np.arange(len(least)) + WINDOW > close[:len(least)]] = 0
    edge = np.zeros(span - 1, np.uint64)
    best = _sliding(np.r_[edge, least, edge], span, np.maximum)
    at = np.flatnonzero((grams <= best) & (best > 0))
    return at, grams[at]


def _sampled_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        lists = batch.column("words")
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        at, run = sampled_places(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), ends)
        text = np.searchsorted(ends, at, "right")
        yield pa.RecordBatch.from_arrays(
            [pa.array(run.view(np.int64)), batch.column("_doc").take(pa.array(text)), batch.column("_key").take(pa.array(text)),
             pa.array((at - np.r_[0, ends][text]).astype(np.int32))], names=["run", "_doc", "_key", "at"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the 50-word windows that hold a shared sampled run."""
    for batch in in_pieces(batches):
        for doc, key, row, places in zip(batch.column("_doc").to_pylist(), batch.column("_key").to_pylist(),
                                         batch.column("words"), batch.column("places"), strict=True):
            w = row.values.to_numpy(zero_copy_only=False).view(np.uint64)
            n = len(w) - WINDOW + 1
            runs = [_runs(w ^ np.uint64(salt), 32) for salt in (0, 0x9E3779B97F4A7C15)]
            # in a repeat, the place with the least digest is shared too
            least = _sliding(runs[0][TOP], WINDOW - TOP + 1, np.minimum)[:n]
            at = np.flatnonzero(np.isin(least, runs[0][TOP][places.values.to_numpy(zero_copy_only=False)]))
            names = [_mixed(r[32][at] * np.uint64(3) + r[16][at + 32] * np.uint64(5) + r[2][at + 48]).view(np.int64) for r in runs]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[0]), pa.array(names[1]), pa.array(np.full(len(at), doc, np.int64)),
                 pa.array(np.full(len(at), key, np.int64)), pa.array(at.astype(np.int32))], names=["a", "b", "_doc", "_key", "at"])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of a text that no repeat covers."""
    for batch in batches:
        out = []
        for key, text, starts in zip(batch["_key"], batch["_text"], batch["starts"], strict=True):
            w = text.encode("utf-8", "surrogatepass").split()
            steps = np.zeros(len(w) + 1, np.int64)
            np.add.at(steps, starts, 1)
            np.add.at(steps, np.asarray(starts) + WINDOW, -1)
            gone = np.cumsum(steps[:-1]) > 0
            kept = b" ".join([x for x, g in zip(w, gone, strict=True) if not g])
            out.append((key, int(gone.sum()), kept.decode("utf-8", "replace"), hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame(out, columns=["_key", "n_removed", "kept_text", "kept_sha256"])


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, n_words, n_removed, kept_text, kept_sha256) per input row.

    A word goes when it lies in 50 consecutive words that also start in a document
    with a lesser id.  ``kept_text`` is NULL where nothing was removed.  Repeats
    within one document, or between rows of one id, stay.  NULL ids count as
    greater than all others; NULL texts have no words; an empty table gives no rows.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    last = F.lit(2**63 - 1)
    own = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("_doc"), key.alias("_key"), F.col(text_col).alias("_text"))
    digests = F.transform(words(F.col("_text")), lambda w: F.xxhash64(w))
    about = saved(docs.select(F.col(id_col).alias("doc_id"), key.alias("_key"), F.md5(F.col(text_col)).alias("_same"),
                              F.size(words(F.col(text_col))).cast("long").alias("n_words"),
                              F.sha2(F.array_join(words(F.col(text_col)), " "), 256).alias("_all")), "text-digests")
    # a copy of a text with a lesser id repeats it whole
    first = about.groupBy("_same").agg(F.min(F.coalesce(F.col("doc_id").cast("long"), last)).alias("_first"))
    about = saved(about.join(first, "_same", "left").withColumn(
        "_copy", F.coalesce((F.col("_first") < F.coalesce(F.col("doc_id").cast("long"), last)) & (F.col("n_words") >= WINDOW),
                            F.lit(False))).drop("_same", "_first"), "text-copies")

    places = saved(own.select("_doc", "_key", digests.alias("words")).mapInArrow(
        _sampled_runs, "run long, _doc long, _key long, at int"), "sampled-runs")
    # written first, so that the joins below can split a run that very many places share
    shared = saved(places.groupBy("run").agg(F.min("_doc").alias("lo"), F.max("_doc").alias("hi"))
              .filter("lo < hi").select("run"), "shared-runs")
    open_ = (places.join(shared, "run").join(about.filter("_copy").select("_key").distinct(), "_key", "left_anti")
             .groupBy("_key").agg(F.collect_set("at").alias("places")))
    texts = saved(own.join(open_, "_key").dropDuplicates(["_key"]), "shared-texts")

    deep = saved(texts.select("_doc", "_key", digests.alias("words"), "places").mapInArrow(
        _windows, "a long, b long, _doc long, _key long, at int"), "passage-windows")
    least = saved(deep.groupBy("a", "b").agg(F.min("_doc").alias("first"), F.max("_doc").alias("_last"))
                  .filter("first < _last"), "repeated-windows")
    found = (deep.join(least.drop("_last"), ["a", "b"]).filter("first < _doc")
             .groupBy("_key").agg(F.collect_set("at").alias("starts")))
    cut = texts.select("_key", "_text").join(found, "_key").mapInPandas(
        _cut, "_key long, n_removed long, kept_text string, kept_sha256 string")

    def unless_copy(if_copy: Column, otherwise: Column) -> Column:
        return F.when(F.col("_copy"), if_copy).otherwise(otherwise)

    return about.join(cut, "_key", "left").select(
        "doc_id", "n_words", unless_copy(F.col("n_words"), F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        unless_copy(F.lit(""), F.col("kept_text")).alias("kept_text"),
        unless_copy(F.sha2(F.lit(""), 256), F.coalesce("kept_sha256", "_all", F.sha2(F.lit(""), 256))).alias("kept_sha256"))


def passage_removals(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document as repeats of earlier ones, and a digest of the rest."""
    return cut_repeats(table(spark, tables, "documents")).drop("kept_text")
