"""Helpers shared by the text operators: words, local names, written tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.session import ensure_checkpoint_dir, prepare_session

#: Word separators: the space and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order, split at spaces only; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may inline a column into each element of a lambda that
    mentions it; binding it as a lambda variable keeps array work linear.
    """
    return F.transform(F.array(value), body)[0]


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts lineage: later steps, retries after a lost executor included, read
    the written rows instead of repeating the work behind them.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The named Parquet table of a folder, with the session made ready for the jobs."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_digests(text: Column) -> Column:
    """64-bit digests of the words of a text, A to Z in lower case."""
    return F.transform(words(lower_ascii(text)), lambda w: F.xxhash64(w))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b): root is the least node it can reach.

    Alternates two steps until nothing changes: every node hands its greater
    neighbours to the least one it knows, then its lesser ones.  A node with very
    many neighbours is only ever aggregated, never gathered in one task.
    """
    def handed(edges: DataFrame, greater: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own = both if greater else both.filter("b < a")
        least = own.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = own.filter("b > a") if greater else own
        pairs = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not greater:
            pairs = pairs.union(least.select("a", F.col("least").alias("b")))
        return pairs.filter("a <> b").distinct()

    now, state = saved(links.select("a", "b").filter("a <> b").distinct(), "links"), None
    while True:
        now = saved(handed(handed(now, True), False), "links")
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(mark) == state:
            break
        state = tuple(mark)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def in_pieces(batches: Iterator[pa.RecordBatch], most: int = 1_500_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` words, or one text, to bound the memory of a task."""
    for batch in batches:
        ends = np.cumsum(batch.column("words").value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop
