"""Analyst reports over the published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatloom.functions.columns import file_verdict, normalize_hash, topology_severity
from threatloom.operators.alerts import intel_malicious_hashes
from threatloom.operators.common import first_row
from threatloom.operators.files import carved_fuid, file_static_features, file_identity

#: The host page shown when no address is given.
DEFAULT_HOST = "10.200.0.66"


def host_lookup(latest: DataFrame, ip: str = DEFAULT_HOST) -> DataFrame:
    """The latest anomaly record of one host (no row when unknown)."""
    return latest.where(F.col("ip") == F.lit(ip.strip())).drop("runs")


def top_anomalous_hosts(latest: DataFrame, history: DataFrame, n: int = 300) -> DataFrame:
    """The ``n`` highest latest scores, with the number of hosts ever scored.

    The host count is one number computed by its own aggregate and added as
    a literal; the ranking is a top-n (planned as a bounded per-partition
    sort), so no step gathers all hosts into one task.
    """
    total = first_row(history.agg(F.count_distinct("ip").alias("n")))["n"]
    s = F.col("anomaly_score")
    order = [s.desc(), F.col("ip").asc()]
    page = latest.where(s.isNotNull() & ~F.isnan(s)).orderBy(*order).limit(n)
    return page.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ip",
                       "anomaly_score", "severity", F.lit(int(total)).cast("long").alias("total_count"))


def filter_nodes(top: DataFrame, threshold: float = 0.0, bands: Sequence[str] = ()) -> DataFrame:
    """Ranked hosts kept by minimum score and topology band."""
    out = top.select("rank", "ip", "anomaly_score", topology_severity(F.col("anomaly_score")).alias("band"))
    out = out.where(F.col("anomaly_score") >= F.lit(threshold))
    if bands:
        out = out.where(F.col("band").isin(*bands))
    return out


def table_counts(history: DataFrame, score_writes: DataFrame) -> DataFrame:
    """Record counts of the host-score history and the file-score table."""
    a = history.agg(F.lit("network_anomalies").alias("table_name"), F.count(F.lit(1)).alias("records"),
                    F.count_distinct("ip").alias("hosts"))
    b = score_writes.agg(F.lit("ml_scores").alias("table_name"), F.count_distinct("sha256").alias("records"),
                         F.lit(None).cast("long").alias("hosts"))
    return a.unionByName(b)


def host_file_exposure(files_log: DataFrame, probs: DataFrame, intel: DataFrame) -> DataFrame:
    """Per host: distinct files received and sent, riskiest score, intel hits."""
    hashed = files_log.distinct().where(F.col("sha256").isNotNull())
    recv = hashed.select(F.explode("rx_hosts").alias("ip"), "sha256", F.lit(True).alias("received"))
    sent = hashed.select(F.explode("tx_hosts").alias("ip"), "sha256", F.lit(False).alias("received"))
    pairs = recv.unionByName(sent).where(F.col("ip").isNotNull()).distinct()
    bad = intel_malicious_hashes(intel).withColumn("bad", F.lit(True))
    j = pairs.join(probs, "sha256", "left").join(bad, "sha256", "left")
    p = F.col("malware_prob")
    return j.groupBy("ip").agg(
        F.count_distinct(F.when(F.col("received"), F.col("sha256"))).alias("files_received"),
        F.count_distinct(F.when(~F.col("received"), F.col("sha256"))).alias("files_sent"),
        F.max(p).alias("max_malware_prob"),
        F.count_distinct(F.when(p > 0.5, F.col("sha256"))).alias("malicious_files"),
        F.count_distinct(F.when(F.col("bad"), F.col("sha256"))).alias("intel_hits"))


def file_report(files_log: DataFrame, carved: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every known hash with size, entropy, type, latest probability and verdict.

    ``snapshot`` is the file-score table keyed by normalized hash.
    """
    logged = files_log.where(F.col("sha256").isNotNull()).withColumn("sha256", normalize_hash(F.col("sha256")))
    keys = (logged.select("sha256").unionByName(snapshot.select("sha256"))
            .where(F.col("sha256").isNotNull()).distinct())
    sizes = logged.groupBy("sha256").agg(F.max("total_bytes").alias("logged_size"))
    mime_counts = (logged.where(F.col("mime_type").isNotNull()).groupBy("sha256", "mime_type")
                   .agg(F.count(F.lit(1)).alias("n")))
    mimes = mime_counts.groupBy("sha256").agg(
        F.min_by("mime_type", F.struct((-F.col("n")).alias("n"), F.col("mime_type"))).alias("file_type"))
    content = file_static_features(carved).select("sha256", F.col("size").alias("carved_size"), "entropy")
    prob = F.coalesce(F.col("malware_prob"), F.lit(0.0))
    j = (keys.join(content, "sha256", "left").join(sizes, "sha256", "left").join(mimes, "sha256", "left")
         .join(snapshot.select("sha256", "malware_prob", "shap_explanations"), "sha256", "left"))
    return j.select("sha256", F.coalesce(F.col("carved_size"), F.col("logged_size")).cast("long").alias("file_size"),
                    "entropy", "file_type", prob.alias("malware_probability"),
                    file_verdict(prob).alias("classification"), "shap_explanations")


def _hex64(c):
    return c.rlike(r"^[0-9a-f]{64}\z")


def integrity_audit(conn: DataFrame, http: DataFrame, dns: DataFrame, files_log: DataFrame,
                    carved: DataFrame, intel: DataFrame, history: DataFrame,
                    score_writes: DataFrame) -> DataFrame:
    """Ten consistency checks, each with its count of distinct offenders."""
    def one(name: str, df: DataFrame, value: str | None = None) -> DataFrame:
        n = F.count(F.lit(1)) if value is None else F.count_distinct(F.col(value))
        return df.agg(F.lit(name).alias("check_name"), n.cast("long").alias("violations"))

    null_src = (conn.select("id_orig_h").unionByName(http.select("id_orig_h")).unionByName(dns.select("id_orig_h"))
                .where(F.col("id_orig_h").isNull()))
    f_hash = files_log.select("sha256").where(F.col("sha256").isNotNull() & ~_hex64(F.col("sha256")))
    i_hash = intel.select("sha256").where(F.col("sha256").isNotNull() & ~_hex64(F.col("sha256")))
    ident = file_identity(carved).select("path", "sha256", carved_fuid(F.col("path")).alias("fuid"))
    logged = files_log.select("fuid", F.col("sha256").alias("logged_sha256"), "uid", "ts")
    mismatch = (ident.join(logged, "fuid", "inner")
                .where(F.col("logged_sha256").isNotNull() & (F.col("logged_sha256") != F.col("sha256"))).select("path"))
    orphan = ident.join(logged, "fuid", "left_anti").select("path")
    # one pass over the connections serves all three link checks
    conn_ts = (conn.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.min("ts").alias("conn_ts")).checkpoint())
    conn_uids = conn_ts.select("uid")
    no_conn = (logged.where(F.col("uid").isNotNull()).join(conn_uids, "uid", "left_anti").select("fuid"))
    http_orphan = http.select("uid").where(F.col("uid").isNotNull()).join(conn_uids, "uid", "left_anti")
    conn_hosts = conn.select(F.col("id_orig_h").alias("ip")).where(F.col("ip").isNotNull()).distinct()
    missing_hosts = history.select("ip").join(conn_hosts, "ip", "left_anti")
    logged_hashes = files_log.select("sha256").where(F.col("sha256").isNotNull()).distinct()
    unseen = score_writes.select("sha256").join(logged_hashes, "sha256", "left_anti")
    early = (logged.join(conn_ts, "uid", "inner").where(F.col("ts") < F.col("conn_ts")).select("fuid"))
    parts = [
        one("null_source_rows", null_src),
        one("files_bad_sha256", f_hash, "sha256"),
        one("intel_bad_sha256", i_hash, "sha256"),
        one("extracted_hash_mismatch", mismatch, "path"),
        one("extracted_without_transfer", orphan, "path"),
        one("transfer_without_connection", no_conn, "fuid"),
        one("http_without_connection", http_orphan, "uid"),
        one("scored_hosts_missing", missing_hosts, "ip"),
        one("scores_unseen", unseen, "sha256"),
        one("file_before_connection", early, "fuid"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC (ties count half) with positive and negative counts.

    The curve is MLlib's exact one (one point per distinct score, no
    binning); its trapezoids give tied pairs half credit.  AUC is NULL
    when either class is empty.
    """
    spark: SparkSession = df.sparkSession
    rows = df.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"))
    counts = first_row(rows.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")))
    pos, neg = int(counts["p"] or 0), int(counts["n"] or 0)
    auc = None
    if pos > 0 and neg > 0:
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                           metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(rows.where(F.col("label").isin(0.0, 1.0))))
    return spark.createDataFrame([(auc, pos, neg)], "auc double, positives long, negatives long")
