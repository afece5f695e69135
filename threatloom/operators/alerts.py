"""Alerts: which hosts and files to raise, how to rank and summarise them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatloom.functions.columns import (
    alert_severity, epoch_to_iso, iso_instant, normalize_hash, round_half_up_2, threat_score)

#: Alert type and text of host alerts linked to a file.
HOST_ALERT_TYPE = "Network + Malware Linked"
HOST_ALERT_TEXT = "High anomaly score ({}) linked with suspicious file analysis."

#: Weighted scores above this are alerts.
ALERT_ABOVE = 0.5

#: Severity order of the alert list; anything else ranks after these.
SEVERITY_ORDER = ("critical", "high", "medium", "low")


def _is_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def suspicious_hosts(latest: DataFrame, min_score: float = 0.5, limit: int = 50) -> DataFrame:
    """Hosts whose latest score is above ``min_score``, highest first, at most ``limit``."""
    s = F.col("anomaly_score")
    return (latest.where(_is_number(s) & (s > F.lit(min_score)))
            .orderBy(s.desc(), F.col("ip").asc()).limit(limit)
            .select("ip", "anomaly_score", "timestamp"))


def host_file_pairs(files_log: DataFrame, side: str = "both") -> DataFrame:
    """Distinct (ip, sha256) of hashed transfers; ``side`` 'src', 'dst' or 'both'."""
    hashed = files_log.where(F.col("sha256").isNotNull())
    lists = {"src": ["tx_hosts"], "dst": ["rx_hosts"], "both": ["tx_hosts", "rx_hosts"]}[side]
    frames = [hashed.select(F.explode(F.col(c)).alias("ip"), "sha256") for c in lists]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("ip").isNotNull()).distinct()


def host_alerts(suspicious: DataFrame, files_log: DataFrame, probs: DataFrame,
                run_ts: float) -> DataFrame:
    """One alert per suspicious host, linked to its riskiest scored file.

    The host list is capped (the suspicious-host query keeps at most 50),
    so it is broadcast to cut the transfer pairs down before any shuffle.
    """
    hosts = F.broadcast(suspicious.select("ip"))
    pairs = host_file_pairs(files_log).join(hosts, "ip", "left_semi").join(probs, "sha256", "inner")
    best = pairs.groupBy("ip").agg(
        F.min_by("sha256", F.struct((-F.col("malware_prob")).alias("p"), F.col("sha256"))).alias("best"))
    joined = suspicious.join(best, "ip", "left")
    score = F.col("anomaly_score")
    before, after = HOST_ALERT_TEXT.split("{}")
    text = F.concat(F.lit(before), round_half_up_2(score), F.lit(after))
    return joined.select(
        "ip", F.coalesce(F.col("best"), F.lit("Unknown")).alias("sha256"),
        score.alias("threat_score"), alert_severity(score).alias("severity"),
        F.lit(HOST_ALERT_TYPE).alias("type"), text.alias("details"),
        F.lit(float(run_ts)).alias("timestamp"), epoch_to_iso(F.lit(float(run_ts))).alias("timestamp_iso"))


def intel_malicious_hashes(intel: DataFrame) -> DataFrame:
    """Normalized hashes that some feed entry reports as known malicious."""
    return (intel.where(F.col("known_malicious") & F.col("sha256").isNotNull())
            .select(normalize_hash(F.col("sha256")).alias("sha256")).distinct())


def correlated_alerts(files_log: DataFrame, probs: DataFrame, latest: DataFrame, intel: DataFrame,
                      side: str = "src", min_score: float = 0.5, run_ts: float = 0.0) -> DataFrame:
    """Weighted threat score per (host, file) pair, kept above ``min_score``.

    Each side is first reduced to one row per key (pairs are distinct,
    probabilities one per hash, scores one per host), so the joins never
    multiply rows.
    """
    return correlated_alerts_for_pairs(host_file_pairs(files_log, side), probs, latest, intel, min_score, run_ts)


def correlated_alerts_for_pairs(pairs: DataFrame, probs: DataFrame, latest: DataFrame, intel: DataFrame,
                                min_score: float = 0.5, run_ts: float = 0.0) -> DataFrame:
    """Threat scores of given (ip, sha256) pairs, kept above ``min_score``."""
    a = F.col("a_score")
    scores = latest.select("ip", F.when(_is_number(F.col("anomaly_score")), F.col("anomaly_score")).alias("a_score"))
    bad = intel_malicious_hashes(intel).withColumn("intel_flag", F.lit(True))
    j = (pairs.join(probs, "sha256", "left").join(scores, "ip", "left").join(bad, "sha256", "left")
         .withColumn("intel_flag", F.coalesce(F.col("intel_flag"), F.lit(False)))
         .withColumn("threat_score", threat_score(F.col("malware_prob"), a, F.col("intel_flag"))))
    return (j.where(F.col("threat_score") > F.lit(min_score))
            .select("ip", "sha256", "malware_prob", a.alias("anomaly_score"), "intel_flag", "threat_score",
                    alert_severity(F.col("threat_score")).alias("severity"),
                    F.lit(float(run_ts)).alias("timestamp")))


def weighed_pairs(pairs: DataFrame, file_scores: DataFrame, host_scores: DataFrame, intel: DataFrame,
                  run_ts: float, alert_above: float = ALERT_ABOVE) -> DataFrame:
    """Every given (ip, sha256) pair with its threat score and whether it is an alert."""
    rows = correlated_alerts_for_pairs(pairs, file_scores, host_scores.select("ip", "anomaly_score"), intel, -1.0, run_ts)
    alert = F.col("threat_score") > alert_above
    return rows.select("ip", "sha256", "malware_prob", "anomaly_score", "intel_flag", "threat_score", alert.alias("alert"),
                       F.when(alert, F.col("severity")).alias("severity"), "timestamp")


def alert_records(weighed: DataFrame) -> DataFrame:
    """The alerts among weighed pairs, as the alerts table stores them."""
    return weighed.where("alert").select(
        "ip", "sha256", "threat_score", "severity", F.lit("Correlated Threat").alias("type"),
        epoch_to_iso(F.col("timestamp")).alias("timestamp"), F.lit(None).cast("string").alias("details"))


def threat_rollup(alerts: DataFrame, by: str = "ip") -> DataFrame:
    """One row per host (or file): max threat score, alert counts, last time."""
    if by not in ("ip", "sha256"):
        raise ValueError("by must be 'ip' or 'sha256'")
    rows = alerts.distinct()
    if by == "sha256":
        rows = rows.where(F.col("sha256") != F.lit("Unknown"))
    return rows.groupBy(F.col(by).alias("entity")).agg(
        F.max("threat_score").alias("max_threat_score"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.lower(F.col("severity")) == F.lit("critical")).alias("critical_alerts"),
        F.max(iso_instant(F.col("timestamp"))).alias("last_seen"))


def _page_with_rank(ordered_cols: Sequence[Column], page: DataFrame, offset: int) -> DataFrame:
    # ranks over an already bounded page (at most offset + limit rows)
    w = Window.orderBy(*ordered_cols)
    return page.withColumn("rank", (F.row_number().over(w) + F.lit(offset)))


def recent_alerts(alerts: DataFrame, n: int = 100) -> DataFrame:
    """Newest alerts first (unparseable times last), with a 1-based rank."""
    t = iso_instant(F.col("timestamp"))
    order = [F.col("_t").desc_nulls_last(), F.col("ip").asc(), F.col("sha256").asc(), F.col("details").asc()]
    page = alerts.withColumn("_t", t).orderBy(*order).limit(n)
    ranked = _page_with_rank(order, page, 0)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "ip", "sha256", "threat_score", "severity",
                         "type", "timestamp", "details")


def alert_summary(page: DataFrame) -> DataFrame:
    """Alerts on the page, how many are exactly 'critical', mean threat score."""
    return page.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col("severity") == F.lit("critical")).alias("critical"),
                    F.avg("threat_score").alias("avg_threat_score"))


def ranked_alerts(alerts: DataFrame, severities: Sequence[str] = (), min_score: float | None = 0.0,
                  offset: int = 0, limit: int = 100) -> DataFrame:
    """A page of de-duplicated alerts ranked by severity, score and time.

    ``min_score`` keeps alerts with ``threat_score >= min_score`` (so a NULL
    score fails it); ``None`` turns the filter off.  ``rank`` is the
    position in the whole filtered order.
    """
    rows = alerts.distinct()
    if severities:
        rows = rows.where(F.lower(F.col("severity")).isin(*[s.lower() for s in severities]))
    if min_score is not None:
        rows = rows.where(F.col("threat_score") >= F.lit(min_score))
    sev = F.lower(F.col("severity"))
    sev_rank = F.lit(len(SEVERITY_ORDER))
    for i, s in reversed(list(enumerate(SEVERITY_ORDER))):
        sev_rank = F.when(sev == F.lit(s), F.lit(i)).otherwise(sev_rank)
    rows = rows.withColumn("_s", sev_rank).withColumn("_t", iso_instant(F.col("timestamp")))
    order = [F.col("_s").asc(), F.col("threat_score").desc_nulls_last(), F.col("_t").desc_nulls_last(),
             F.col("ip").asc(), F.col("sha256").asc(), F.col("type").asc(), F.col("details").asc()]
    page = rows.orderBy(*order).limit(offset + limit)
    ranked = _page_with_rank(order, page, 0).where(F.col("rank") > F.lit(offset))
    return ranked.select(F.col("rank").cast("long").alias("rank"), "ip", "sha256", "threat_score", "severity",
                         "type", "timestamp", "details")
