"""Readers of carved files and of published result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.sources.sinks import latest_version

#: Formats of tables that are folders of files and may keep versions.
FILE_FORMATS = ("parquet", "json", "csv", "orc")


def binary_file_scan(spark: SparkSession, folder: str, glob: str | None = None,
                     max_bytes: int | None = None) -> DataFrame:
    """Carved files under ``folder`` as (path, modification_time, content).

    Reads recursively with Spark's ``binaryFile`` source; unreadable files
    are skipped rather than failing the job.  ``max_bytes`` drops files
    larger than that before their content is read (a cell holds at most
    2 GB).  Note that the source skips empty files and names starting with
    '_' or '.', as all Hadoop-style readers do.
    """
    reader = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("ignoreCorruptFiles", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    if max_bytes is not None:
        files = files.where(F.col("length") <= F.lit(max_bytes))
    return files.select("path", F.col("modificationTime").alias("modification_time"), "content")


def read_result_table(spark: SparkSession, location: str, fmt: str = "parquet", schema=None,
                      **options) -> DataFrame:
    """A published result table in any Spark data source format, by its own path.

    Of a table or export that keeps versions below its path, the newest finished one is
    read.  Spark's own reader does it, so filters and columns are passed down to the files.

    Parquet by default; a document store or another catalogue is a format
    name plus its options (for example a connector's ``collection``).
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest_version(spark, location) or location) if location and fmt in FILE_FORMATS else (
        reader.load(location) if location else reader.load())
