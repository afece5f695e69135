"""State tables of streaming jobs: each micro-batch appends a part, and parts are merged now and then."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from threatloom.sources import sinks

#: Parts appended to a table before they are merged into one.
MERGE_AFTER = 16


class StateTables:
    """Tables under ``root``, each with a function that reduces all its rows to the current ones.

    Parts carry the id of their micro-batch: one that is replayed finds its part and
    writes nothing.  A merged part stands for all before it.
    """

    def __init__(self, root: str, merges: Mapping[str, Callable[[DataFrame], DataFrame]], merge_after: int | None = None):
        self.root, self.merges, self.merge_after = root, merges, merge_after or MERGE_AFTER

    def parts(self, spark: SparkSession, name: str) -> list[str]:
        """The newest merged part of a table and all parts after it."""
        parts = sinks.list_versions(spark, f"{self.root}/{name}")
        merged = [i for i, p in enumerate(parts) if "-merged" in p.rsplit("/", 1)[-1]]
        return parts[merged[-1]:] if merged else parts

    def part(self, spark: SparkSession, name: str, batch_id: int) -> str | None:
        return sinks.tagged_version(spark, f"{self.root}/{name}", f"batch{batch_id}")

    def add(self, spark: SparkSession, name: str, batch_id: int, build: Callable[[], DataFrame]) -> DataFrame:
        """The micro-batch's part, written now unless it is there already."""
        return spark.read.parquet(self.part(spark, name, batch_id) or sinks.write_snapshot(
            build(), f"{self.root}/{name}", f"batch{batch_id}"))

    def current(self, spark: SparkSession, name: str, batch_id: int | None = None) -> DataFrame | None:
        """The table's current rows, or None before its first part; with a ``batch_id`` many parts are merged for good."""
        parts = self.parts(spark, name)
        if not parts:
            return None
        rows = self.merges[name](spark.read.parquet(*parts))
        if batch_id is None or len(parts) <= self.merge_after:
            return rows
        return spark.read.parquet(sinks.write_snapshot(rows, f"{self.root}/{name}", f"merged{batch_id}"))
