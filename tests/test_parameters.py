"""Non-default parameters, checked against brute-force pandas versions of the same rules."""

import math

import pandas as pd
import pytest

from tests.conftest import data_dir
from threatloom.plans import results

SEVERITY_RANK = {"critical": 0, "high": 1, "medium": 2, "low": 3}


@pytest.fixture(scope="module")
def alerts():
    return pd.read_parquet(f"{data_dir('odd')}/alert_history.parquet")


def _iso(ts):
    t = pd.to_datetime(ts, errors="coerce", utc=True, format="ISO8601") if ts is not None else pd.NaT
    return t


def test_ranked_alerts_filters_and_offset(spark, alerts):
    got = results.ranked_alerts(spark, data_dir("odd"), severities=["CRITICAL", "medium"], min_score=0.6,
                                offset=3, limit=10).toPandas()
    d = alerts.drop_duplicates()
    d = d[d["severity"].str.lower().isin(["critical", "medium"]) & (d["threat_score"] >= 0.6)].copy()
    d["s"] = d["severity"].str.lower().map(SEVERITY_RANK).fillna(4)
    d["t"] = d["timestamp"].map(_iso)
    rows = sorted(d.itertuples(), key=lambda r: (
        r.s, -r.threat_score, 0 if pd.notna(r.t) else 1, -(r.t.value if pd.notna(r.t) else 0),
        r.ip, r.sha256, r.type, r.details))
    want = [(i + 1, r.ip, r.sha256, r.details) for i, r in enumerate(rows)][3:13]
    assert [(r.rank, r.ip, r.sha256, r.details) for r in got.itertuples()] == want


def test_threat_rollup_by_file_skips_unknown(spark, alerts):
    got = results.threat_rollup(spark, data_dir("odd"), by="sha256").toPandas().set_index("entity")
    d = alerts.drop_duplicates()
    d = d[d["sha256"] != "Unknown"]
    assert set(got.index) == set(d["sha256"])
    for h, g in d.groupby("sha256"):
        assert got.loc[h, "alerts"] == len(g)
        assert got.loc[h, "critical_alerts"] == (g["severity"].str.lower() == "critical").sum()
        m = g["threat_score"].max()
        assert (pd.isna(m) and pd.isna(got.loc[h, "max_threat_score"])) or math.isclose(got.loc[h, "max_threat_score"], m)


def test_filter_nodes_threshold_and_bands(spark):
    top = results.top_anomalous_hosts(spark, data_dir("odd")).toPandas()
    got = results.filter_nodes(spark, data_dir("odd"), threshold=0.31, bands=["Medium", "High"]).toPandas()

    def band(s):
        return "Critical" if s > 0.8 else "High" if s > 0.6 else "Medium" if s > 0.3 else "Normal"

    want = top[(top["anomaly_score"] >= 0.31) & top["anomaly_score"].map(band).isin(["Medium", "High"])]
    assert list(got["rank"]) == list(want["rank"])


def test_unknown_host_lookup_is_empty(spark):
    assert results.host_lookup(spark, data_dir("odd"), ip=" 203.0.113.250 ").count() == 0
    assert results.host_lookup(spark, data_dir("odd"), ip=" 10.200.0.66 ").count() == 1


def test_correlated_alerts_for_receivers(spark, scratch):
    got = results.correlated_alerts(spark, data_dir("sf0.01"), side="dst", min_score=0.0, out_dir=scratch).toPandas()
    files = pd.read_parquet(f"{data_dir('sf0.01')}/files_log.parquet")
    hashed = files[files["sha256"].notna()]
    pairs = {(ip, h) for hosts, h in zip(hashed["rx_hosts"], hashed["sha256"]) if hosts is not None
             for ip in hosts if ip is not None}
    # with a zero cut every receiver pair with any signal is kept, and only those
    assert {(r.ip, r.sha256) for r in got.itertuples()} <= pairs
    assert (got["threat_score"] > 0.0).all()
    assert len(got) == len(pairs)


def test_suspicious_hosts_parameters(spark):
    got = results.suspicious_hosts(spark, data_dir("sf0.01"), min_score=0.05, limit=3).toPandas()
    latest = results.latest_host_scores(spark, data_dir("sf0.01")).toPandas()
    want = latest[latest["anomaly_score"].notna() & (latest["anomaly_score"] > 0.05)]
    want = want.sort_values(["anomaly_score", "ip"], ascending=[False, True]).head(3)
    assert list(got["ip"]) == list(want["ip"])
