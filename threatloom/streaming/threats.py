"""Host scores, file scores and alerts kept current from live logs and carved files.

A micro-batch is first reduced to small sums per host, port and peer, and appended to
the state tables; the logs themselves are never read again.  Features come from the
sums, so rows count in whatever order and batch they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatloom.operators import alerts as al
from threatloom.operators import anomaly as an
from threatloom.operators import classifier as cl
from threatloom.operators import files as fo
from threatloom.operators.hosts import FEATURE_LOGTYPES, RARE_PORT_THRESHOLD, host_log_rows
from threatloom.sources import sinks
from threatloom.streaming.state import StateTables

#: State tables and the sums that they keep for each combination of their other columns.
SUMS = {"hosts": ("rows", "orig_bytes", "resp_bytes", "entropy", "names"), "ports": ("rows",), "peers": (), "pairs": (),
        "file_scores": ()}


def threat_updates(logs: Mapping[str, DataFrame], carved: DataFrame) -> DataFrame:
    """One stream of log rows, file transfers and carved files, told apart by ``kind``."""
    rows = host_log_rows(logs, FEATURE_LOGTYPES).select(
        F.lit("log").alias("kind"), "ip", "dst", "port", "orig_bytes", "resp_bytes", "dns_entropy")
    transfers = logs["files"].select(F.lit("transfer").alias("kind"), "sha256", "tx_hosts")
    return rows.unionByName(transfers, allowMissingColumns=True).unionByName(
        carved.select(F.lit("file").alias("kind"), "content"), allowMissingColumns=True)


def _merged(rows: DataFrame, name: str) -> DataFrame:
    sums = SUMS[name]
    if not sums:
        return rows.distinct()
    return rows.groupBy(*[c for c in rows.columns if c not in sums]).agg(*[F.sum(c).alias(c) for c in sums])


def batch_sums(batch: DataFrame) -> dict[str, DataFrame]:
    """What a micro-batch adds to the state tables of logs and transfers."""
    rows = batch.where(F.col("kind") == "log").withColumn("rows", F.lit(1).cast("long"))
    known = rows.where(F.col("ip").isNotNull())
    return {
        "hosts": _merged(known.select("ip", "rows", "orig_bytes", "resp_bytes", F.col("dns_entropy").alias("entropy"),
                                      F.col("dns_entropy").isNotNull().cast("long").alias("names")), "hosts"),
        # rows without a host count towards how rare a port is
        "ports": _merged(rows.where(F.col("port").isNotNull()).select("ip", "port", "rows"), "ports"),
        "peers": known.where(F.col("dst").isNotNull()).select("ip", "dst").distinct(),
        "pairs": al.host_file_pairs(batch.where(F.col("kind") == "transfer"), "src"),
    }


def features_from_sums(hosts: DataFrame, ports: DataFrame, peers: DataFrame) -> DataFrame:
    """The six host features from the state tables."""
    rare = ports.groupBy("port").agg(F.sum("rows").alias("seen")).where(F.col("seen") < RARE_PORT_THRESHOLD)
    hits = ports.join(rare, "port", "left_semi").groupBy("ip").agg(F.sum("rows").alias("rare_port_count"))
    fan_out = peers.groupBy("ip").agg(F.count(F.lit(1)).alias("unique_dest_ips"))
    none = F.lit(0)
    return hosts.join(fan_out, "ip", "left").join(hits, "ip", "left").select(
        "ip", F.col("rows").alias("conn_count"), F.coalesce("unique_dest_ips", none).alias("unique_dest_ips"),
        F.coalesce("orig_bytes", none).cast("double").alias("total_orig_bytes"),
        F.coalesce("resp_bytes", none).cast("double").alias("total_resp_bytes"),
        F.when(F.col("names") > 0, F.col("entropy") / F.col("names")).otherwise(0.0).alias("avg_dns_entropy"),
        F.coalesce("rare_port_count", none).alias("rare_port_count"))


def start_threat_updates(updates: DataFrame, intel: DataFrame, hosts_model: an.HostModel, clf: cl.FileClassifier,
                         out: str, checkpoint: str, run_ts: float, available_now: bool = True) -> StreamingQuery:
    """Publish ``host_scores``, ``threats`` and ``alerts`` under ``out`` after each micro-batch.

    All writes carry the micro-batch's id, so one that is replayed finds its own and
    changes nothing.  Each distinct file content is scored once.
    """
    state = StateTables(f"{out}/state", {name: partial(_merged, name=name) for name in SUMS})

    def once(spark: SparkSession, name: str, tag: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{out}/{name}"
        return spark.read.parquet(sinks.tagged_version(spark, path, tag) or sinks.write_snapshot(build(), path, tag))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, tag = batch.sparkSession, f"batch{batch_id}"
        if sinks.tagged_version(spark, f"{out}/alerts", tag):
            return
        for name, rows in batch_sums(batch).items():
            state.add(spark, name, batch_id, lambda rows=rows: rows)

        def new_scores() -> DataFrame:
            found = fo.file_static_features(batch.where(F.col("kind") == "file"))
            old = state.current(spark, "file_scores")
            if old is not None:
                found = found.join(old.select("sha256"), "sha256", "left_anti")
            found = found.checkpoint()
            vectors = found.select("sha256", fo.static_vector(F.col("size"), F.col("entropy"), F.col("histogram")).alias("features"))
            return cl.score_files(clf, vectors, found, run_ts)

        state.add(spark, "file_scores", batch_id, new_scores)
        now = {name: state.current(spark, name, batch_id) for name in SUMS}
        features = features_from_sums(now["hosts"], now["ports"], now["peers"])
        scores = once(spark, "host_scores", tag, lambda: an.score_with_model(features, hosts_model, keep=["ip"]).select(
            "ip", "anomaly_score", "severity", "cluster"))
        threats = once(spark, "threats", tag, lambda: al.weighed_pairs(
            now["pairs"], now["file_scores"].select("sha256", "malware_prob"), scores, intel, run_ts))
        once(spark, "alerts", tag, lambda: al.alert_records(threats))

    writer = updates.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
