"""Threat-hunting jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatloom.operators import hunting as hu
from threatloom.sources import schemas
from threatloom.sources.logs import read_log_tables, read_table


def beacon_scan(spark: SparkSession, tables: str) -> DataFrame:
    """How regularly each host contacts each destination, to find machine-like check-ins."""
    return hu.beacon_scan(read_log_tables(spark, tables, ("conn",))["conn"])


def dns_tunnel_scan(spark: SparkSession, tables: str) -> DataFrame:
    """How much distinct text each host sends in DNS names under each domain."""
    return hu.dns_tunnel_scan(read_log_tables(spark, tables, ("dns",))["dns"])


def incident_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts, high anomaly scores and risky transfers of every alerted host, in order of time."""
    return hu.incident_timeline(
        read_table(spark, tables, "alert_history", schemas.ALERT_HISTORY),
        read_table(spark, tables, "network_anomalies", schemas.NETWORK_ANOMALIES),
        read_log_tables(spark, tables, ("files",))["files"],
        read_table(spark, tables, "score_writes", schemas.SCORE_WRITES))


def scan_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Bursts of failed connections per host, with how many hosts and ports each burst tried."""
    return hu.scan_episodes(read_log_tables(spark, tables, ("conn",))["conn"])


def outbreak_trace(spark: SparkSession, tables: str) -> DataFrame:
    """How each malicious file spread from host to host, and when it was recognised."""
    return hu.outbreak_trace(
        read_log_tables(spark, tables, ("files",))["files"], read_table(spark, tables, "score_writes", schemas.SCORE_WRITES),
        read_table(spark, tables, "intel_feed", schemas.INTEL_FEED))


def indicator_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Hashes, senders, domains and URLs that delivered malicious files, with victims and other use."""
    logs = read_log_tables(spark, tables, ("files", "http"))
    return hu.indicator_feed(logs["files"], logs["http"], read_table(spark, tables, "score_writes", schemas.SCORE_WRITES),
                             read_table(spark, tables, "intel_feed", schemas.INTEL_FEED))
