"""Per-host behaviour features from the connection, HTTP and DNS logs.

The features of a host are built by **one** aggregation keyed by the host's
address, fed by a bag union of the three logs projected to the few columns
the features need.  Port rarity is a global property, so it is computed by a
separate small aggregate (one row per port) and joined back as a flag before
the per-host aggregate.  A single busy host (a scanner can hold a large share
of all rows) costs nothing extra: partial aggregation collapses its rows on
every map task before the shuffle, and distinct counts are planned as a
two-level aggregate keyed first by (host, destination).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatloom.functions.columns import FAILED_CONN_STATES, char_entropy
from threatloom.sources.logs import event_time, label_of

#: A destination port is rare when seen in fewer log rows than this.
RARE_PORT_THRESHOLD = 5

#: Log types whose rows count towards host features.
FEATURE_LOGTYPES = ("conn", "http", "dns")

#: Width of the host feature time windows.
WINDOW_WIDTH = "5 minutes"

#: The six model features, in model order.
FEATURE_COLUMNS = ("conn_count", "unique_dest_ips", "total_orig_bytes", "total_resp_bytes",
                   "avg_dns_entropy", "rare_port_count")


def host_log_rows(logs: Mapping[str, DataFrame], logtypes=FEATURE_LOGTYPES, keep: Sequence[str] = ()) -> DataFrame:
    """Bag union of the feature logs, projected to the feature inputs.

    Columns: ip, dst, port, orig_bytes, resp_bytes (conn only), label,
    is_dns, dns_entropy (DNS rows only), ts, event_time where the logs have it, and ``keep``.  NULL-host rows are kept: they
    count towards port rarity.
    """
    frames = []
    for lt in logtypes:
        df = logs[lt]
        is_conn, is_dns = lt == "conn", lt == "dns"
        null_long = F.lit(None).cast("long")
        frames.append(df.select(
            F.col("id_orig_h").alias("ip"),
            F.col("id_resp_h").alias("dst"),
            F.col("id_resp_p").alias("port"),
            (F.col("orig_bytes") if is_conn else null_long).alias("orig_bytes"),
            (F.col("resp_bytes") if is_conn else null_long).alias("resp_bytes"),
            label_of(F.col("dataset")).alias("label"),
            F.lit(is_dns).alias("is_dns"),
            (char_entropy(F.col("query")) if is_dns else F.lit(None).cast("double")).alias("dns_entropy"),
            F.col("ts").alias("ts"),
            *([F.col("event_time")] if "event_time" in df.columns else []), *keep,
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rare_ports(rows: DataFrame, threshold: int = RARE_PORT_THRESHOLD) -> DataFrame:
    """Ports (non-NULL) seen in fewer than ``threshold`` rows: (id_resp_p, row_count)."""
    return (rows.where(F.col("port").isNotNull())
            .groupBy(F.col("port").alias("id_resp_p"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") < F.lit(threshold)))


def with_rare_flag(rows: DataFrame, rare: DataFrame) -> DataFrame:
    """Add boolean ``rare_port`` to each row by joining the rare-port list.

    Ports are 16-bit numbers, so the list has at most 65,536 rows and is sent to all
    tasks.  A join by port would gather all rows of a busy port, such as 443, in one task.
    """
    flags = rare.select(F.col("id_resp_p").alias("port"), F.lit(True).alias("rare_port"))
    return (rows.join(F.broadcast(flags), on="port", how="left")
            .withColumn("rare_port", F.coalesce(F.col("rare_port"), F.lit(False))))


def _majority_label() -> Column:
    # mean label >= 0.5 without floating point: 2 * sum >= count (a tie is 1)
    return F.when(F.sum("label") * 2 >= F.count(F.lit(1)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def _feature_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("conn_count"),
        F.count_distinct("dst").alias("unique_dest_ips"),
        F.coalesce(F.sum("orig_bytes"), F.lit(0)).cast("double").alias("total_orig_bytes"),
        F.coalesce(F.sum("resp_bytes"), F.lit(0)).cast("double").alias("total_resp_bytes"),
        F.coalesce(F.avg(F.when(F.col("is_dns"), F.col("dns_entropy"))), F.lit(0.0)).alias("avg_dns_entropy"),
        F.count_if(F.col("rare_port")).alias("rare_port_count"),
        _majority_label().alias("label"),
    ]


def host_features(rows: DataFrame, threshold: int = RARE_PORT_THRESHOLD) -> DataFrame:
    """Six behavioural features and the majority label per source host.

    ``rows`` come from :func:`host_log_rows`.  conn_count counts log rows of
    every type (a connection with an HTTP request counts twice); byte totals
    are sums with NULL as 0; avg_dns_entropy is the mean entropy of the
    host's DNS query names (0 with none); rare_port_count counts rows, not
    distinct ports; label is 1 when at least half the host's rows are
    malicious.  NULL hosts are dropped after port rarity is counted.
    """
    flagged = with_rare_flag(rows.where(F.col("ip").isNotNull()), rare_ports(rows, threshold))
    return flagged.groupBy("ip").agg(*_feature_aggs())


def capture_host_features(rows: DataFrame, threshold: int = RARE_PORT_THRESHOLD) -> DataFrame:
    """Host features per capture (``dataset``), with port rarity over all captures."""
    flagged = with_rare_flag(rows.where(F.col("ip").isNotNull()), rare_ports(rows, threshold))
    return flagged.groupBy("dataset", "ip").agg(*_feature_aggs())


def windowed_host_features(rows: DataFrame, threshold: int = RARE_PORT_THRESHOLD,
                           width: str = WINDOW_WIDTH) -> DataFrame:
    """Host features per tumbling window of the row's own time (late rows included).

    Port rarity stays global over all rows.
    """
    flagged = with_rare_flag(rows.where(F.col("ip").isNotNull()), rare_ports(rows, threshold))
    w = F.window(event_time(F.col("ts")), width)
    return (flagged.groupBy("ip", w.alias("w")).agg(*_feature_aggs())
            .select("ip", F.col("w.start").alias("time_window_start"),
                    F.col("w.end").alias("time_window_end"), *FEATURE_COLUMNS, "label"))


def rare_port_count(rows: DataFrame, threshold: int = RARE_PORT_THRESHOLD) -> DataFrame:
    """Per host, rows that hit a rare port; hosts without any are absent."""
    flagged = with_rare_flag(rows.where(F.col("ip").isNotNull()), rare_ports(rows, threshold))
    return (flagged.where(F.col("rare_port")).groupBy("ip")
            .agg(F.count(F.lit(1)).alias("rare_port_count")))


def extended_host_features(conn: DataFrame, dns: DataFrame) -> DataFrame:
    """Per-host byte means, bytes per connection, failed connections, DNS queries."""
    rows = conn.select(
        F.col("id_orig_h").alias("ip"), F.lit(True).alias("is_conn"),
        F.col("orig_bytes"), F.col("resp_bytes"), F.col("conn_state"),
    ).unionByName(dns.select(
        F.col("id_orig_h").alias("ip"), F.lit(False).alias("is_conn"),
        F.lit(None).cast("long").alias("orig_bytes"), F.lit(None).cast("long").alias("resp_bytes"),
        F.lit(None).cast("string").alias("conn_state"),
    ))
    conn_rows = F.count_if(F.col("is_conn"))
    byte_sum = (F.coalesce(F.sum("orig_bytes"), F.lit(0)) + F.coalesce(F.sum("resp_bytes"), F.lit(0))).cast("double")
    return (rows.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        conn_rows.alias("conn_rows"),
        F.avg("orig_bytes").alias("avg_orig_bytes"),
        F.avg("resp_bytes").alias("avg_resp_bytes"),
        F.when(conn_rows > 0, byte_sum / conn_rows).alias("avg_bytes_per_conn"),
        F.count_if(F.col("is_conn") & F.col("conn_state").isin(*FAILED_CONN_STATES)).alias("failed_conns"),
        F.count_if(~F.col("is_conn")).alias("dns_queries"),
    ))


def approx_host_fanout(conn: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Row count and an HLL estimate of distinct destinations per host.

    Uses a DataSketches HLL sketch (2^12 buckets, about 1.6% relative
    standard error).  Its list and set modes keep small cardinalities exact,
    and sketches are mergeable, so the same measure works on streams.
    """
    return (conn.where(F.col("id_orig_h").isNotNull())
            .groupBy(F.col("id_orig_h").alias("ip"))
            .agg(F.count(F.lit(1)).alias("conn_rows"),
                 F.hll_sketch_agg("id_resp_h", lg_config_k).alias("sketch"))
            .select("ip", "conn_rows",
                    F.hll_sketch_estimate("sketch").cast("long").alias("approx_unique_dest")))


def domain_entropy(dns: DataFrame) -> DataFrame:
    """Per distinct DNS query name: entropy, lookups, hosts and NXDOMAIN answers."""
    per_query = (dns.where(F.col("query").isNotNull()).groupBy("query").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_distinct("id_orig_h").alias("hosts"),
        F.count_if(F.col("rcode_name") == F.lit("NXDOMAIN")).alias("nxdomain"),
    ))
    return per_query.select("query", char_entropy(F.col("query")).alias("entropy"),
                            "lookups", "hosts", "nxdomain")


def traffic_edges(conn: DataFrame) -> DataFrame:
    """Host-to-host edges: connections, byte totals, failures, first and last time."""
    return (conn.where(F.col("id_orig_h").isNotNull() & F.col("id_resp_h").isNotNull())
            .groupBy(F.col("id_orig_h").alias("src_ip"), F.col("id_resp_h").alias("dst_ip"))
            .agg(F.count(F.lit(1)).alias("connections"),
                 F.coalesce(F.sum("orig_bytes"), F.lit(0)).cast("long").alias("orig_bytes"),
                 F.coalesce(F.sum("resp_bytes"), F.lit(0)).cast("long").alias("resp_bytes"),
                 F.count_if(F.col("conn_state").isin(*FAILED_CONN_STATES)).alias("failed"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def conn_count(rows: DataFrame) -> DataFrame:
    """Log rows per source host, over every feature log type."""
    return rows.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("conn_count"))


def unique_dest_ips(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL destinations per source host."""
    return rows.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count_distinct("dst").alias("unique_dest_ips"))


def byte_totals(rows: DataFrame) -> DataFrame:
    """Bytes sent and received per source host (connection rows; NULL as 0)."""
    return rows.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.coalesce(F.sum("orig_bytes"), F.lit(0)).cast("double").alias("total_orig_bytes"),
        F.coalesce(F.sum("resp_bytes"), F.lit(0)).cast("double").alias("total_resp_bytes"))


def majority_label(rows: DataFrame) -> DataFrame:
    """1 when at least half a host's rows come from the malicious capture."""
    return rows.where(F.col("ip").isNotNull()).groupBy("ip").agg(_majority_label().alias("label"))


def avg_dns_entropy(rows: DataFrame) -> DataFrame:
    """Mean character entropy of a host's DNS query names (0 with none)."""
    return rows.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.coalesce(F.avg(F.when(F.col("is_dns"), F.col("dns_entropy"))), F.lit(0.0)).alias("avg_dns_entropy"))


def dns_queries(dns: DataFrame) -> DataFrame:
    """(id_orig_h, query) of every DNS row."""
    return dns.select("id_orig_h", "query")
