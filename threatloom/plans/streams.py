"""Streaming jobs run to completion over the available input.

Each job starts its query with ``availableNow`` (process what is there,
then stop), waits for it, and returns the table it wrote.  Checkpoints and
outputs live in a fresh run folder under the warehouse, so rerunning a job
from its checkpoint picks up only input it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatloom.plans.models import DEFAULT_RUN_TS, trained_classifier
from threatloom.session import new_run_dir, prepare_session, table_path, warehouse_dir
from threatloom.sources import schemas, sinks
from threatloom.sources.logs import labelled_logs, read_log_tables, read_table
from threatloom.streaming import alerts as sa
from threatloom.streaming import files as sf
from threatloom.streaming import logs as sl
from threatloom.streaming.sources import log_table_stream, table_stream

#: Column order of the streamed log table.
STREAM_LOG_COLUMNS = ("logtype", "dataset", "label", "ts", "event_time", "uid", "id_orig_h", "id_orig_p",
                      "id_resp_h", "id_resp_p", "orig_bytes", "resp_bytes", "conn_state", "query", "fuid", "sha256")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def log_streams(spark: SparkSession, tables: str, logtypes=("conn", "http", "dns", "files")) -> dict[str, DataFrame]:
    return {lt: log_table_stream(spark, stream_path(spark, table_path(tables, f"{lt}_log")), lt) for lt in logtypes}


def stream_logs(spark: SparkSession, tables: str, out_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Ingest the four logs as streams into the labelled log table.

    A job given the ``run_dir`` of a stopped one goes on from its checkpoint.
    """
    run = run_dir or new_run_dir(out_dir or warehouse_dir(spark), "stream_logs")
    for q in sl.start_log_ingest(log_streams(spark, tables), f"{run}/table", f"{run}/checkpoint",
                                 quarantine=f"{run}/quarantine"):
        q.awaitTermination()
    # declared types: a capture named '007' stays text
    schema = labelled_logs(read_log_tables(spark, tables)).schema.add("event_time", "timestamp")
    return spark.read.schema(schema).parquet(f"{run}/table").select(*STREAM_LOG_COLUMNS)


#: The streamed log table of JSON lines.
LINE_LOG_SCHEMA = ("file_name string, line_no bigint, logtype string, dataset string, label int, ts double, "
                   "event_time timestamp, uid string, id_orig_h string, id_orig_p int, id_resp_h string, id_resp_p int, "
                   "orig_bytes double, resp_bytes double, conn_state string, query string, fuid string, sha256 string")


def stream_logs_json(spark: SparkSession, tables: str, out_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Ingest JSON-lines sensor logs as a stream; malformed lines go to a quarantine table with a reason.

    A job given the ``run_dir`` of a stopped one goes on from its checkpoint.
    """
    prepare_session(spark)
    run = run_dir or new_run_dir(out_dir or warehouse_dir(spark), "stream_logs_json")
    lines = table_stream(spark, stream_path(spark, table_path(tables, "sensor_json_lines")), schemas.LOG_LINES)
    for q in sl.start_line_ingest(lines, f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint"):
        q.awaitTermination()
    names = [c.split()[0] for c in LINE_LOG_SCHEMA.split(", ")]
    return spark.read.schema(LINE_LOG_SCHEMA).parquet(f"{run}/table").select(*names)


STREAM_SCORE_SCHEMA = ("sha256 string, size bigint, entropy double, raw_prob double, malware_prob double, "
                       "verdict string, shap_explanations array<struct<feature_index:int,shap_value:double>>, "
                       "model_version string, timestamp double")


def stream_file_scores(spark: SparkSession, tables: str, run_ts: float = DEFAULT_RUN_TS,
                       out_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Score carved files as they arrive, skipping hashes already scored.

    A job given the ``run_dir`` of a stopped one goes on from its checkpoint.
    """
    root = out_dir or warehouse_dir(spark)
    run = run_dir or new_run_dir(root, "stream_file_scores")
    clf = trained_classifier(spark, tables, out_dir)
    files = table_stream(spark, stream_path(spark, table_path(tables, "extracted_files")), schemas.EXTRACTED_FILES)
    known = read_table(spark, tables, "score_writes", schemas.SCORE_WRITES).select("sha256")
    q = sf.start_file_scoring(files, clf, known, f"{run}/out", f"{root}/ml_scores", f"{run}/checkpoint", run_ts)
    q.awaitTermination()
    scored = sinks.read_versions(spark, f"{run}/out")
    if scored is None:
        return spark.createDataFrame([], STREAM_SCORE_SCHEMA)
    return scored


def stream_alerts(spark: SparkSession, tables: str, run_ts: float = DEFAULT_RUN_TS,
                  out_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Keep correlated alerts current from streams of transfers, scores and host scores.

    A job given the ``run_dir`` of a stopped one goes on from its checkpoint.
    """
    run = run_dir or new_run_dir(out_dir or warehouse_dir(spark), "stream_alerts")
    files = log_table_stream(spark, stream_path(spark, table_path(tables, "files_log")), "files")
    scores = table_stream(spark, stream_path(spark, table_path(tables, "score_writes")), schemas.SCORE_WRITES)
    hosts = table_stream(spark, stream_path(spark, table_path(tables, "network_anomalies")),
                         schemas.NETWORK_ANOMALIES)
    intel = read_table(spark, tables, "intel_feed", schemas.INTEL_FEED)
    q = sa.start_alert_updates(sa.tagged_union(files, scores, hosts), intel, f"{run}/state", f"{run}/checkpoint",
                               run_ts=run_ts)
    q.awaitTermination()
    cur = sa.current_alerts(spark, f"{run}/state")
    return cur if cur is not None else spark.createDataFrame(
        [], "ip string, sha256 string, malware_prob double, anomaly_score double, intel_flag boolean, "
            "threat_score double, severity string, timestamp double")
