"""Jobs over the sensor logs: labelled logs, host features and host scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threatloom.operators import anomaly as an
from threatloom.operators import hosts as ops
from threatloom.operators import iforest
from threatloom.session import new_run_dir, warehouse_dir
from threatloom.sources import logs as src
from threatloom.sources import sinks

#: Default run time stamped on published rows (2026-03-09T00:00:00Z).
DEFAULT_RUN_TS = 1773014400.0


def _feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    return ops.host_log_rows(src.read_log_tables(spark, tables, ops.FEATURE_LOGTYPES))


def labelled_log_load(spark: SparkSession, tables: str) -> DataFrame:
    """All four sensor logs as one labelled, typed table (repeats kept)."""
    return src.labelled_logs(src.read_log_tables(spark, tables))


def normalize_logs(spark: SparkSession, tables: str) -> DataFrame:
    """All four logs in one flat shape with UTC event times."""
    return src.normalize_logs(src.read_log_tables(spark, tables))


def dataset_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Record counts by log type and capture."""
    return src.dataset_stats(src.read_log_tables(spark, tables))


def rare_ports(spark: SparkSession, tables: str) -> DataFrame:
    """Destination ports seen in fewer than five log rows."""
    return ops.rare_ports(_feature_rows(spark, tables))


def freeze_rare_ports(spark: SparkSession, tables: str, out_dir: str | None = None) -> str:
    """Save the rare-port list of a batch run for streaming jobs; returns its version folder.

    Port rarity is global, so streams cannot decide it from what they have
    seen so far; they load the newest frozen list instead.
    """
    root = out_dir or warehouse_dir(spark)
    return sinks.write_snapshot(ops.rare_ports(_feature_rows(spark, tables)), f"{root}/models/rare_ports")


def frozen_rare_ports(spark: SparkSession, out_dir: str | None = None) -> DataFrame:
    """The newest frozen rare-port list."""
    root = out_dir or warehouse_dir(spark)
    frozen = sinks.read_snapshot(spark, f"{root}/models/rare_ports")
    if frozen is None:
        raise FileNotFoundError("no frozen rare-port list; run freeze_rare_ports first")
    return frozen


def rare_port_count(spark: SparkSession, tables: str) -> DataFrame:
    """Per host, log rows hitting a rare destination port."""
    return ops.rare_port_count(_feature_rows(spark, tables))


def host_features(spark: SparkSession, tables: str) -> DataFrame:
    """Six behavioural features and the majority label per source host."""
    return ops.host_features(_feature_rows(spark, tables))


def extended_host_features(spark: SparkSession, tables: str) -> DataFrame:
    """Byte means, bytes per connection, failed connections and DNS queries per host."""
    logs = src.read_log_tables(spark, tables, ("conn", "dns"))
    return ops.extended_host_features(logs["conn"], logs["dns"])


def windowed_host_features(spark: SparkSession, tables: str) -> DataFrame:
    """Host features per five-minute window."""
    return ops.windowed_host_features(_feature_rows(spark, tables))


def domain_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Entropy and usage of each distinct DNS query name."""
    return ops.domain_entropy(src.read_log_tables(spark, tables, ("dns",))["dns"])


def approx_host_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and estimated distinct destinations per host."""
    return ops.approx_host_fanout(src.read_log_tables(spark, tables, ("conn",))["conn"])


def checkpointed_host_features(spark: SparkSession, tables: str, observation: Observation | None = None) -> DataFrame:
    """Host features materialised once in the checkpoint folder.

    Fitting reads the host table several times (scaler, k-means
    iterations, scoring); the checkpoint keeps those passes off the logs.
    """
    rows = _feature_rows(spark, tables)
    if observation is not None:
        rows = rows.observe(observation, F.count_if(F.col("ip").isNull()).alias("null_source_rows"),
                            F.count(F.lit(1)).alias("log_rows"))
    return ops.host_features(rows).checkpoint(eager=True)


def standardized_host_features(spark: SparkSession, tables: str) -> DataFrame:
    """The six host features as z-scores over all hosts."""
    feats = checkpointed_host_features(spark, tables)
    means, sds = an.fit_scaler(feats, ops.FEATURE_COLUMNS)
    return feats.select("ip", *an.standardize_columns(ops.FEATURE_COLUMNS, means, sds))


def cluster_hosts(spark: SparkSession, tables: str, k: int = an.KMEANS_K) -> DataFrame:
    """k-means clusters of the standardized host features."""
    feats = checkpointed_host_features(spark, tables)
    model = an.fit_host_model(feats, k=k)
    scored = an.score_with_model(feats, model, keep=["ip"])
    return an.with_cluster_sizes(scored).select("ip", "cluster", "cluster_size",
                                                F.col("anomaly_score").alias("distance"))


#: Output columns of the host anomaly job.
ANOMALY_RUN_COLUMNS = ("ip", "anomaly_score", "severity", "cluster", "cluster_size", "num_connections",
                       "unique_dst_ips", "avg_bytes_sent", "avg_bytes_received", "dns_entropy",
                       "rare_ports_count", "label", "timestamp")


def host_anomaly_run(spark: SparkSession, tables: str, run_ts: float = DEFAULT_RUN_TS,
                     out_dir: str | None = None) -> DataFrame:
    """The host anomaly job, end to end.

    Loads the labelled logs, builds six features per host (NULL-source rows
    counted and dropped), standardizes them, clusters with k-means (k=2),
    scores each host by its distance to its centre and grades it.  The run
    then publishes: its rows (read back as the result), an append to the
    ``network_anomalies`` history, a JSON-lines export replacing the last
    one, the fitted scaler and centres, and a run summary.
    """
    root = out_dir or warehouse_dir(spark)
    run_dir = new_run_dir(root, "host_anomaly_run")
    obs = Observation("host_logs")
    feats = checkpointed_host_features(spark, tables, obs)
    model = an.fit_host_model(feats)
    scored = an.with_cluster_sizes(an.score_with_model(feats, model, keep=["ip", *ops.FEATURE_COLUMNS, "label"]))
    result = scored.select(
        "ip", "anomaly_score", "severity", "cluster", "cluster_size",
        F.col("conn_count").alias("num_connections"), F.col("unique_dest_ips").alias("unique_dst_ips"),
        F.col("total_orig_bytes").alias("avg_bytes_sent"), F.col("total_resp_bytes").alias("avg_bytes_received"),
        F.col("avg_dns_entropy").alias("dns_entropy"), F.col("rare_port_count").alias("rare_ports_count"),
        "label", F.lit(float(run_ts)).alias("timestamp"))
    result.write.parquet(f"{run_dir}/hosts")
    published = spark.read.parquet(f"{run_dir}/hosts")
    model.save(spark, f"{root}/models/hosts")
    sinks.append_table(an.anomaly_records(published, run_ts), f"{root}/network_anomalies")
    sinks.export_json(published, f"{root}/exports/network_anomalies")
    metrics = obs.get
    spark.createDataFrame(
        [(float(run_ts), int(metrics.get("log_rows", 0)), int(metrics.get("null_source_rows", 0)),
          model.iterations, model.to_json())],
        "run_ts double, log_rows long, null_source_rows long, kmeans_iterations int, model string",
    ).coalesce(1).write.parquet(f"{run_dir}/summary")
    return published


def windowed_host_scores(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Score each host's five-minute windows with k-means fitted on all windows.

    Saves the fitted scaler and centres for the streaming scorer under
    ``<warehouse>/models/window_host_model``.
    """
    root = out_dir or warehouse_dir(spark)
    windows = ops.windowed_host_features(_feature_rows(spark, tables)).checkpoint(eager=True)
    model = an.fit_host_model(windows.withColumn("key", F.concat_ws("|", "ip", F.col("time_window_start").cast("string"))),
                              key="key", version="window-kmeans-1")
    model.save(spark, f"{root}/models/window_host_model")
    scored = an.score_with_model(windows, model, keep=["ip", "time_window_start"])
    return scored.select("ip", "time_window_start", "anomaly_score", "severity", "cluster")


def baseline_deviation_run(spark: SparkSession, tables: str, baseline: str = "baseline", out_dir: str | None = None) -> DataFrame:
    """How far every host of the other captures departs from the hosts of the baseline capture.

    Saves the baseline's means and deviations under ``<warehouse>/models/baseline`` to
    score later captures with.
    """
    rows = ops.host_log_rows(src.read_log_tables(spark, tables, ops.FEATURE_LOGTYPES), keep=["dataset"])
    feats = ops.capture_host_features(rows).checkpoint(eager=True)
    normal = feats.where(F.col("dataset") == baseline)
    model = an.HostModel(list(ops.FEATURE_COLUMNS), *an.fit_scaler(normal), version="baseline-1")
    model.save(spark, f"{out_dir or warehouse_dir(spark)}/models/baseline")
    known = normal.select("ip", F.lit(True).alias("in_baseline"))
    return an.baseline_deviation(feats.where(F.col("dataset") != baseline), model).join(known, "ip", "left").select(
        "dataset", "ip", "deviation", "top_feature", F.coalesce("in_baseline", F.lit(False)).alias("in_baseline"))


def isolation_forest(spark: SparkSession, tables: str, trees: int = 100, sample_size: int = 256,
                     seed: int = 42) -> DataFrame:
    """Isolation-forest anomaly score of every host on its six features."""
    feats = checkpointed_host_features(spark, tables)
    forest = iforest.fit_forest(feats, ops.FEATURE_COLUMNS, trees=trees, sample_size=sample_size, seed=seed)
    return iforest.score_forest(feats, forest, ops.FEATURE_COLUMNS)


def conn_count(spark: SparkSession, tables: str) -> DataFrame:
    """Log rows per source host."""
    return ops.conn_count(_feature_rows(spark, tables))


def unique_dest_ips(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct destinations per source host."""
    return ops.unique_dest_ips(_feature_rows(spark, tables))


def byte_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes sent and received per source host."""
    return ops.byte_totals(_feature_rows(spark, tables))


def majority_label(spark: SparkSession, tables: str) -> DataFrame:
    """Majority capture label per source host."""
    return ops.majority_label(_feature_rows(spark, tables))


def avg_dns_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Mean DNS query-name entropy per source host."""
    return ops.avg_dns_entropy(_feature_rows(spark, tables))


def dns_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Source host and query name of every DNS row."""
    return ops.dns_queries(src.read_log_tables(spark, tables, ("dns",))["dns"])
