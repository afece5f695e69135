"""Published tables in hash buckets, each bucket with a version of its own.

Parquet has no in-place update.  Rows are therefore dealt into buckets by the hash of
their key, and an update writes anew only the buckets that it touches.  A small table
names the current folder of every bucket; it is replaced last, so readers see all of an
update or nothing of it, and one that failed half way changes nothing.  This assumes one
writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.sources import sinks

#: Buckets of a new table; an existing one keeps its number.
BUCKETS = 64


class BucketTable:
    """The table under ``path``: named parts (say, rows and what is known of their writes) in the same buckets."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path = spark, path.rstrip("/")
        current = sinks.read_snapshot(spark, f"{self.path}/current")
        # one row per part and bucket
        rows = current.collect() if current is not None else []
        self.folders = {(r["part"], r["bucket"]): r["folder"] for r in rows}
        self.buckets = rows[0]["buckets"] if rows else buckets

    def bucket(self, key: str) -> Column:
        """Number of the bucket that holds a key."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, part: str, schema, buckets: Iterable[int] | None = None) -> DataFrame:
        """Rows of a part, of all buckets or those given; none of a table or bucket not written yet."""
        wanted = range(self.buckets) if buckets is None else buckets
        folders = [self.folders[part, b] for b in wanted if (part, b) in self.folders]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, parts: Mapping[str, DataFrame], key: str, touched: Iterable[int]) -> None:
        """Make ``parts`` all that the ``touched`` buckets hold; the other buckets stay as they are."""
        version, folders = f"{self.path}/versions/{uuid.uuid4().hex}", dict(self.folders)
        for part, rows in parts.items():
            rows.withColumn("bucket", self.bucket(key)).repartition("bucket").write.partitionBy("bucket").parquet(f"{version}/{part}")
            for b in touched:
                folders.pop((part, b), None)
                if sinks.path_exists(self.spark, f"{version}/{part}/bucket={b}"):
                    folders[part, b] = f"{version}/{part}/bucket={b}"
        sinks.write_snapshot(self.spark.createDataFrame(
            [(p, b, folder, self.buckets) for (p, b), folder in folders.items()],
            "part string, bucket int, folder string, buckets int").coalesce(1), f"{self.path}/current")
        self.folders = folders
