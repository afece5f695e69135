"""Incremental five-minute host feature windows and their scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatloom.operators import anomaly as an
from threatloom.operators.hosts import WINDOW_WIDTH, host_log_rows, with_rare_flag
from threatloom.sources.logs import event_time

#: Rows this late (by event time) still count; state is kept this far behind.
ALLOWED_LATENESS = "2 hours"


def window_features(streams: Mapping[str, DataFrame], rare: DataFrame, lateness: str = ALLOWED_LATENESS,
                    width: str = WINDOW_WIDTH) -> DataFrame:
    """Host feature windows over log streams, emitted once each window closes.

    ``rare`` is the frozen rare-port list of a batch run (port rarity is a
    global property and cannot be decided from a stream prefix).  Rows are first
    summed per window, host and destination, and these sums then per window and
    host.  A destination is thus a state row of its own: a scanner's windows are
    spread over all tasks, and no row grows with the number of its destinations.
    """
    # one watermark per log: the slowest of them decides when a window closes
    rows = host_log_rows({lt: df.withColumn("event_time", event_time(F.col("ts"))).withWatermark("event_time", lateness)
                          for lt, df in streams.items()})
    flagged = with_rare_flag(rows.where(F.col("ip").isNotNull()), rare)
    sums = ("rows", "orig_bytes", "resp_bytes", "entropy", "names", "rare_rows", "label_rows")
    by_peer = flagged.groupBy("ip", "dst", F.window("event_time", width).alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("orig_bytes").alias("orig_bytes"), F.sum("resp_bytes").alias("resp_bytes"),
        F.sum("dns_entropy").alias("entropy"), F.count("dns_entropy").alias("names"),
        F.count_if(F.col("rare_port")).alias("rare_rows"), F.sum("label").alias("label_rows"))
    by_host = by_peer.groupBy("ip", "w").agg(F.count("dst").alias("peers"), *[F.sum(c).alias(c) for c in sums])
    none = F.lit(0)
    return by_host.select(
        "ip", F.col("w.start").alias("time_window_start"), F.col("w.end").alias("time_window_end"),
        F.col("rows").alias("conn_count"), F.col("peers").alias("unique_dest_ips"),
        F.coalesce("orig_bytes", none).cast("double").alias("total_orig_bytes"),
        F.coalesce("resp_bytes", none).cast("double").alias("total_resp_bytes"),
        F.when(F.col("names") > 0, F.col("entropy") / F.col("names")).otherwise(0.0).alias("avg_dns_entropy"),
        F.col("rare_rows").alias("rare_port_count"),
        F.when(F.col("label_rows") * 2 >= F.col("rows"), 1).otherwise(0).cast("int").alias("label"))


def start_window_features(streams: Mapping[str, DataFrame], rare: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append closed windows to ``table``; each window is written once."""
    w = (window_features(streams, rare).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(table)


def score_windows(windows: DataFrame, model: an.HostModel) -> DataFrame:
    """Standardize with the saved scaler, assign the nearer saved centre, grade."""
    scored = an.score_with_model(windows, model, keep=["ip", "time_window_start"])
    return scored.select("ip", "time_window_start", "anomaly_score", "severity", "cluster")


def start_window_scoring(windows: DataFrame, model: an.HostModel, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Score a stream of closed windows and append them to the score history."""
    w = (score_windows(windows, model).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(table)
