"""The whole analysis, from raw logs and carved files to published alerts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatloom.operators import alerts as al
from threatloom.operators import reports as rp
from threatloom.operators import scores as sc
from threatloom.operators.anomaly import HostModel
from threatloom.plans import files, hosts, models
from threatloom.plans.streams import log_streams, stream_path
from threatloom.session import new_run_dir, prepare_session, table_path, warehouse_dir
from threatloom.sources import schemas, sinks
from threatloom.sources.logs import read_log_tables, read_table
from threatloom.streaming.sources import table_stream
from threatloom.streaming.threats import start_threat_updates, threat_updates

def published_reports(spark: SparkSession, tables: str, root: str) -> dict[str, DataFrame]:
    """Analyst reports over the tables that a run published under ``root``.

    ``top_hosts``, ``file_report`` and ``recent_alerts`` read the run's score
    history, file scores and alerts; without any alert yet the last is empty.
    """
    history = spark.read.schema(schemas.NETWORK_ANOMALIES).parquet(f"{root}/network_anomalies")
    alerts = sinks.read_snapshot(spark, f"{root}/alerts", schemas.ALERT_HISTORY)
    if alerts is None:
        alerts = spark.createDataFrame([], schemas.ALERT_HISTORY)
    return {
        "top_hosts": rp.top_anomalous_hosts(sc.latest_host_scores(history), history),
        "file_report": rp.file_report(read_log_tables(spark, tables, ("files",))["files"],
                                      read_table(spark, tables, "extracted_files", schemas.EXTRACTED_FILES),
                                      sc.read_scores(spark, f"{root}/ml_scores")),
        "recent_alerts": al.recent_alerts(alerts),
    }


def threat_analysis_run(spark: SparkSession, tables: str, run_ts: float = models.DEFAULT_RUN_TS,
                        out_dir: str | None = None) -> DataFrame:
    """Score hosts and files, weigh every (host, file) pair and publish alerts and reports.

    Everything is published under ``out_dir``, or a folder of this run's own:
    the models, the host score history, the file scores, the file catalog,
    threat intel, the alerts and the analyst reports.  A run without alerts
    leaves earlier ones in place.  Returns one row per sender and file hash.
    """
    root = out_dir or new_run_dir(warehouse_dir(spark), "threat_analysis_run")
    run = new_run_dir(root, "runs")
    scored_hosts = hosts.host_anomaly_run(spark, tables, run_ts, out_dir=root)
    scored_files = models.file_scoring_run(spark, tables, run_ts, out_dir=root)
    sinks.write_snapshot(files.file_catalog(spark, tables), f"{root}/file_catalog")
    sinks.write_snapshot(files.intel_enrich(spark, tables), f"{root}/threat_intel")

    pairs = al.host_file_pairs(read_log_tables(spark, tables, ("files",))["files"], "src")
    al.weighed_pairs(pairs, scored_files.select("sha256", "malware_prob"), scored_hosts,
                     read_table(spark, tables, "intel_feed", schemas.INTEL_FEED), run_ts).write.parquet(f"{run}/pairs")
    result = spark.read.parquet(f"{run}/pairs")
    sinks.replace_unless_empty(al.alert_records(result), f"{root}/alerts")
    for name, report in published_reports(spark, tables, root).items():
        report.write.parquet(f"{run}/{name}")
    return result


def live_threat_run(spark: SparkSession, tables: str, run_ts: float = models.DEFAULT_RUN_TS,
                    analysis: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Keep scores and alerts current from the live logs and carved files, with saved models.

    ``analysis`` is the folder in which a threat analysis published its models; without
    it one is run first.  A job given the ``run_dir`` of a stopped one goes on from its
    checkpoint.  Returns one row per sender and file hash seen so far.
    """
    prepare_session(spark)
    run = run_dir or new_run_dir(warehouse_dir(spark), "live_threat_run")
    models_of = analysis or f"{run}/analysis"
    if sinks.latest_version(spark, f"{models_of}/threat_intel") is None:
        threat_analysis_run(spark, tables, run_ts, models_of)
    carved = table_stream(spark, stream_path(spark, table_path(tables, "extracted_files")), schemas.EXTRACTED_FILES)
    start_threat_updates(
        threat_updates(log_streams(spark, tables), carved), read_table(spark, tables, "intel_feed", schemas.INTEL_FEED),
        HostModel.load(spark, f"{models_of}/models/hosts"), models.trained_classifier(spark, tables, models_of),
        run, f"{run}/checkpoint", run_ts).awaitTermination()
    return sinks.read_snapshot(spark, f"{run}/threats")
