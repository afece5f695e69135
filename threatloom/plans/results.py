"""Jobs over the published tables: host scores, file scores and alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.functions.columns import normalize_hash
from threatloom.operators import alerts as al
from threatloom.operators import graph as gr
from threatloom.operators import hosts as ho
from threatloom.operators import reports as rp
from threatloom.operators import scores as sc
from threatloom.plans.hosts import host_features
from threatloom.session import new_run_dir, warehouse_dir
from threatloom.sources import schemas, sinks
from threatloom.sources.files import read_result_table
from threatloom.sources.logs import read_log_tables, read_table

#: Default run time stamped on published rows (2026-03-09T00:00:00Z).
DEFAULT_RUN_TS = 1773014400.0


def _history(spark, tables):
    return read_table(spark, tables, "network_anomalies", schemas.NETWORK_ANOMALIES)


def _writes(spark, tables):
    return read_table(spark, tables, "score_writes", schemas.SCORE_WRITES)


def _alerts(spark, tables):
    return read_table(spark, tables, "alert_history", schemas.ALERT_HISTORY)


def _files_log(spark, tables):
    return read_table(spark, tables, "files_log", schemas.table_schema("files"))


def _intel(spark, tables):
    return read_table(spark, tables, "intel_feed", schemas.INTEL_FEED)


def latest_host_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Latest score and features per host from the score history."""
    return sc.latest_host_scores(_history(spark, tables))


def host_lookup(spark: SparkSession, tables: str, ip: str = rp.DEFAULT_HOST) -> DataFrame:
    """One host's latest anomaly record."""
    return rp.host_lookup(latest_host_scores(spark, tables), ip)


def top_anomalous_hosts(spark: SparkSession, tables: str, n: int = 300) -> DataFrame:
    """Hosts ranked by latest score, with the total host count."""
    hist = _history(spark, tables)
    return rp.top_anomalous_hosts(sc.latest_host_scores(hist), hist, n)


def filter_nodes(spark: SparkSession, tables: str, threshold: float = 0.0,
                 bands: Sequence[str] = ()) -> DataFrame:
    """Ranked hosts filtered by score and topology band."""
    return rp.filter_nodes(top_anomalous_hosts(spark, tables), threshold, bands)


def suspicious_hosts(spark: SparkSession, tables: str, min_score: float = 0.5, limit: int = 50) -> DataFrame:
    """Hosts whose latest score exceeds ``min_score``, highest first."""
    return al.suspicious_hosts(latest_host_scores(spark, tables), min_score, limit)


def table_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Record counts of the published score tables."""
    return rp.table_counts(_history(spark, tables), _writes(spark, tables))


def score_upsert(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Merge the scorer's write log into the file-score table and read it back.

    Without ``out_dir`` the table is a new one of this run.  Applying the same log again,
    or a longer one, counts each write once.
    """
    table = f"{out_dir or new_run_dir(warehouse_dir(spark), 'score_upsert')}/ml_scores"
    sc.upsert_scores(spark, _writes(spark, tables), table)
    return sc.read_scores(spark, table)


def recent_alerts(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """Newest alerts first."""
    return al.recent_alerts(_alerts(spark, tables), n)


def alert_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Totals of the current alert page."""
    return al.alert_summary(recent_alerts(spark, tables))


def ranked_alerts(spark: SparkSession, tables: str, severities: Sequence[str] = (), min_score: float | None = 0.0,
                  offset: int = 0, limit: int = 100) -> DataFrame:
    """A filtered page of alerts ranked by severity, score and time."""
    return al.ranked_alerts(_alerts(spark, tables), severities, min_score, offset, limit)


def threat_rollup(spark: SparkSession, tables: str, by: str = "ip") -> DataFrame:
    """Alerts rolled up per host (or per file)."""
    return al.threat_rollup(_alerts(spark, tables), by)


def host_alerts(spark: SparkSession, tables: str, run_ts: float = DEFAULT_RUN_TS,
                out_dir: str | None = None) -> DataFrame:
    """One alert per suspicious host, published to the alerts table.

    An empty result leaves the previous alerts in place.
    """
    root = out_dir or warehouse_dir(spark)
    sus = suspicious_hosts(spark, tables)
    alerts = al.host_alerts(sus, _files_log(spark, tables), sc.latest_probabilities(_writes(spark, tables)), run_ts)
    version = sinks.replace_unless_empty(alerts, f"{root}/alerts")
    return spark.read.parquet(version) if version else alerts


def published_alerts(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The alerts table as last published, read by its own path; without one, alerts are raised first."""
    root = out_dir or new_run_dir(warehouse_dir(spark), "published_alerts")
    if sinks.latest_version(spark, f"{root}/alerts") is None:
        alerts = host_alerts(spark, tables, out_dir=root)
        if sinks.latest_version(spark, f"{root}/alerts") is None:
            return alerts
    return read_result_table(spark, f"{root}/alerts")


def correlated_alerts(spark: SparkSession, tables: str, side: str = "src", min_score: float = 0.5,
                      run_ts: float = DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Weighted threat scores per (host, file), published when any pass the cut."""
    root = out_dir or warehouse_dir(spark)
    alerts = al.correlated_alerts(_files_log(spark, tables), sc.latest_probabilities(_writes(spark, tables)),
                                  latest_host_scores(spark, tables), _intel(spark, tables), side, min_score, run_ts)
    version = sinks.replace_unless_empty(alerts, f"{root}/correlated_alerts")
    return spark.read.parquet(version) if version else alerts


def traffic_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The host-to-host traffic graph."""
    return ho.traffic_edges(read_table(spark, tables, "conn_log", schemas.table_schema("conn")))


def host_neighbours(spark: SparkSession, tables: str, k: int = 15) -> DataFrame:
    """Each host's busiest peers."""
    return gr.host_neighbours(traffic_edges(spark, tables), k)


def risk_topology(spark: SparkSession, tables: str) -> DataFrame:
    """Fan-in, fan-out, band, alerts and risky peers per graph node."""
    return gr.risk_topology(traffic_edges(spark, tables), latest_host_scores(spark, tables), _alerts(spark, tables))


def traffic_hubs(spark: SparkSession, tables: str, rounds: int = gr.HUB_ROUNDS) -> DataFrame:
    """Hub and authority scores and connected groups of the whole traffic graph."""
    return gr.traffic_hubs(traffic_edges(spark, tables), rounds)


def host_file_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Per host file exposure and risk."""
    return rp.host_file_exposure(_files_log(spark, tables), sc.latest_probabilities(_writes(spark, tables)),
                                 _intel(spark, tables))


def host_score_auc(spark: SparkSession, tables: str) -> DataFrame:
    """ROC AUC of the latest stored host scores against the capture labels."""
    scores = latest_host_scores(spark, tables).where(
        F.col("anomaly_score").isNotNull() & ~F.isnan(F.col("anomaly_score")))
    labels = host_features(spark, tables).select("ip", "label")
    both = scores.join(labels, "ip", "inner").select("label", F.col("anomaly_score").alias("score"))
    return rp.roc_auc(both)


def file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every known hash with size, entropy, type, probability, verdict, explanation."""
    snap = sc.score_snapshot(_writes(spark, tables), key=normalize_hash(F.col("sha256")))
    carved = read_table(spark, tables, "extracted_files", schemas.EXTRACTED_FILES)
    return rp.file_report(_files_log(spark, tables), carved, snap)


def integrity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Consistency checks across logs, carved files and stored results."""
    logs = read_log_tables(spark, tables, ("conn", "http", "dns", "files"))
    carved = read_table(spark, tables, "extracted_files", schemas.EXTRACTED_FILES)
    return rp.integrity_audit(logs["conn"], logs["http"], logs["dns"], logs["files"], carved,
                              _intel(spark, tables), _history(spark, tables), _writes(spark, tables))
