"""Keep correlated alerts current as transfers, scores and host scores arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatloom.operators import alerts as al
from threatloom.operators import scores as sc
from threatloom.streaming.state import StateTables


def tagged_union(files: DataFrame, scores: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One stream of the three update kinds, told apart by ``kind``."""
    f = files.select(F.lit("files").alias("kind"), "sha256", "tx_hosts", "rx_hosts")
    s = scores.select(F.lit("scores").alias("kind"), "sha256", "malware_prob", "shap_explanations",
                      "model_version", F.col("timestamp").alias("score_ts"))
    a = anomalies.select(F.lit("anomalies").alias("kind"), "ip", "anomaly_score", "features",
                         F.col("timestamp").alias("host_ts"))
    return f.unionByName(s, allowMissingColumns=True).unionByName(a, allowMissingColumns=True)


def _latest_hosts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip").agg(F.max("l").alias("l"))


def _latest_verdicts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip", "sha256").agg(F.max_by("alert", "batch").alias("alert"), F.max("batch").alias("batch"))


def alert_state(state: str) -> StateTables:
    """The state tables: file scores, latest row per host, distinct pairs, and the latest verdict on each pair."""
    return StateTables(state, {"scores": sc.merged_snapshots, "hosts": _latest_hosts, "pairs": lambda rows: rows.distinct(),
                               "alerts": _latest_verdicts})


def start_alert_updates(updates: DataFrame, intel: DataFrame, state: str, checkpoint: str,
                        side: str = "src", min_score: float = 0.5, run_ts: float = 0.0,
                        available_now: bool = True) -> StreamingQuery:
    """Add each micro-batch to the state tables under ``state`` and judge touched pairs anew.

    Only pairs whose host, hash or transfer appears in the micro-batch are judged, and
    only those verdicts are written; replaying a micro-batch changes nothing.
    """
    tables = alert_state(state)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if tables.part(spark, "alerts", batch_id):
            return
        of = {k: batch.where(F.col("kind") == k) for k in ("files", "scores", "anomalies")}
        new_pairs = tables.add(spark, "pairs", batch_id, lambda: al.host_file_pairs(of["files"], side))
        new_scores = tables.add(spark, "scores", batch_id, lambda: sc.score_snapshot(of["scores"].select(
            "sha256", "malware_prob", "shap_explanations", "model_version", F.col("score_ts").alias("timestamp"))))
        new_hosts = tables.add(spark, "hosts", batch_id, lambda: _latest_hosts(of["anomalies"].select(
            "ip", F.struct(F.col("host_ts").alias("timestamp"), "anomaly_score", "features").alias("l"))))
        pairs, scores, hosts = (tables.current(spark, k, batch_id) for k in ("pairs", "scores", "hosts"))
        touched = (new_pairs.unionByName(pairs.join(new_scores.select("sha256"), "sha256", "left_semi").select("ip", "sha256"))
                   .unionByName(pairs.join(new_hosts.select("ip"), "ip", "left_semi")).distinct())
        found = al.correlated_alerts_for_pairs(
            touched, scores.where(F.col("malware_prob").isNotNull()).select("sha256", "malware_prob"),
            hosts.select("ip", F.col("l.anomaly_score").alias("anomaly_score")), intel, min_score, run_ts)
        alert = F.struct(*[c for c in found.columns if c not in ("ip", "sha256")]).alias("alert")
        # a pair that is no alert (any more) gets a verdict without one
        tables.add(spark, "alerts", batch_id, lambda: touched.join(found.select("ip", "sha256", alert), ["ip", "sha256"], "left")
                   .withColumn("batch", F.lit(batch_id)))
        tables.current(spark, "alerts", batch_id)

    w = updates.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def current_alerts(spark: SparkSession, state: str) -> DataFrame | None:
    """The alerts as of the last finished micro-batch."""
    verdicts = alert_state(state).current(spark, "alerts")
    return None if verdicts is None else verdicts.where(F.col("alert").isNotNull()).select("ip", "sha256", "alert.*")
