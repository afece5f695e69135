"""Continuous ingest of the sensor logs into the labelled log table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatloom.sources.json_lines import labelled_lines, parsed_lines, sensor_lines
from threatloom.sources.logs import event_time, to_labelled, union_logs


def labelled_stream(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union of log streams in the labelled-log shape plus ``event_time``."""
    frames = []
    for lt, df in streams.items():
        if "_corrupt_record" not in df.columns:
            df = df.withColumn("_corrupt_record", F.lit(None).cast("string"))
        frames.append(to_labelled(df, lt, extra=["_corrupt_record"]))
    rows = union_logs(frames)
    cols = [c for c in rows.columns if c != "_corrupt_record"]
    at = cols.index("ts") + 1
    ordered = cols[:at] + ["event_time"] + cols[at:]
    return rows.withColumn("event_time", event_time(F.col("ts"))).select(*ordered, "_corrupt_record")


def start_log_ingest(streams: Mapping[str, DataFrame], table: str, checkpoint: str,
                     quarantine: str | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Append labelled rows to ``table`` (partitioned by dataset and log type).

    Nothing is dropped for lateness.  Malformed records (JSON lines that did
    not parse) go to ``quarantine`` by a second query instead of the table.
    """
    rows = labelled_stream(streams)
    good = rows.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    w = good.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/logs") \
        .partitionBy("dataset", "logtype").outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w
    queries = [w.start(table)]
    if quarantine is not None and any("_corrupt_record" in s.columns for s in streams.values()):
        bad = (rows.where(F.col("_corrupt_record").isNotNull())
               .select("logtype", "dataset", "ts", "uid", "_corrupt_record"))
        q = bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
        q = q.trigger(availableNow=True) if available_now else q
        queries.append(q.start(quarantine))
    return queries


def start_line_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Append raw JSON lines to ``table``, and malformed ones with a reason to ``quarantine``.

    Each table has a query and a checkpoint of its own, so both hold every line
    exactly once however often the queries are stopped and restarted.
    """
    parsed = parsed_lines(sensor_lines(lines))
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    good = labelled_lines(parsed).writeStream.partitionBy("dataset", "logtype")
    queries = []
    for name, writer, path in (("logs", good, table), ("quarantine", bad.writeStream, quarantine)):
        writer = writer.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/{name}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start(path))
    return queries
