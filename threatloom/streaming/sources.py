"""Streaming readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.sources import schemas
from threatloom.sources.logs import sanitize_columns


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or glob) read as a stream of new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def log_table_stream(spark: SparkSession, path: str, logtype: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored log table (underscore names, ``dataset`` column) read as a stream."""
    return table_stream(spark, path, schemas.table_schema(logtype), max_files_per_trigger)


def json_log_stream(spark: SparkSession, path: str, logtype: str, dataset: str) -> DataFrame:
    """Sensor JSON lines read as a stream; malformed lines keep their text in ``_corrupt_record``."""
    lines = spark.readStream.text(path).where(F.trim(F.col("value")) != F.lit(""))
    return _parse_sensor_json(lines.select(F.col("value").alias("_text")), logtype, dataset)


def _parse_sensor_json(rows: DataFrame, logtype: str, dataset: str) -> DataFrame:
    schema = schemas.sensor_schema(logtype).add("_corrupt_record", "string")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    parsed = rows.select(F.from_json(F.col("_text"), schema, options).alias("r")).select("r.*")
    return sanitize_columns(parsed).withColumn("dataset", F.lit(dataset))


def kafka_log_stream(spark: SparkSession, servers: str, topic: str, logtype: str, dataset: str,
                     **options) -> DataFrame:
    """One sensor log type from a Kafka topic (one JSON record per message).

    Needs Spark's Kafka connector on the classpath.  Messages are parsed with
    the declared sensor schema; a message that does not parse keeps its text
    in ``_corrupt_record`` so the ingest sets it aside.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).options(**options).load())
    return _parse_sensor_json(raw.select(F.col("value").cast("string").alias("_text")), logtype, dataset)
