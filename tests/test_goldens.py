"""Hand-computed results for every threshold boundary and quirk."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from threatloom.functions import columns as fc
from threatloom.functions.bytes import byte_histogram
from threatloom.operators import alerts as al
from threatloom.operators import anomaly as an
from threatloom.operators import classifier as cl
from threatloom.operators import files as fo
from threatloom.operators import hosts as ho
from threatloom.operators import reports as rp
from threatloom.sources import schemas


def log_table(spark, logtype, rows):
    schema = schemas.table_schema(logtype)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def golden_logs(spark):
    mal, ok = "malicious", "baseline"
    conn = log_table(spark, "conn", [
        dict(id_orig_h="A", id_resp_h="X", id_resp_p=80, orig_bytes=100, resp_bytes=1000, dataset=ok),
        dict(id_orig_h="A", id_resp_h="Y", id_resp_p=80, orig_bytes=50, dataset=ok),
        dict(id_orig_h="B", id_resp_h="X", id_resp_p=80, orig_bytes=10, resp_bytes=20, dataset=mal),
        dict(id_orig_h="B", id_resp_h="X", id_resp_p=80, orig_bytes=30, resp_bytes=40, dataset=ok),
        dict(id_orig_h="C", id_resp_h="Y", id_resp_p=4444, dataset=mal),
    ])
    http = log_table(spark, "http", [dict(id_orig_h="A", id_resp_h="X", id_resp_p=80, dataset=ok)])
    dns = log_table(spark, "dns", [
        dict(id_orig_h="A", id_resp_h="Z", id_resp_p=53, query="abcd", dataset=ok),
        dict(id_orig_h="A", id_resp_h="Z", id_resp_p=53, dataset=ok),
        dict(id_orig_h="C", id_resp_h="Z", id_resp_p=53, query="aabb", dataset=mal),
    ])
    return {"conn": conn, "http": http, "dns": dns}


def test_host_features_golden(spark):
    got = {r["ip"]: r.asDict() for r in ho.host_features(ho.host_log_rows(golden_logs(spark))).collect()}
    want = {
        "A": (5, 3, 150.0, 1000.0, 1.0, 2, 0),
        "B": (2, 1, 40.0, 60.0, 0.0, 0, 1),
        "C": (2, 2, 0.0, 0.0, 1.0, 2, 1),
    }
    assert set(got) == set(want)
    for ip, w in want.items():
        g = got[ip]
        assert (g["conn_count"], g["unique_dest_ips"], g["total_orig_bytes"], g["total_resp_bytes"],
                g["avg_dns_entropy"], g["rare_port_count"], g["label"]) == w


def test_rare_ports_boundary(spark):
    rows = ho.host_log_rows(golden_logs(spark))
    got = {r["id_resp_p"]: r["row_count"] for r in ho.rare_ports(rows).collect()}
    assert got == {53: 3, 4444: 1}  # port 80 is seen exactly five times: not rare


def test_null_source_rows_count_for_rarity_but_are_dropped(spark):
    logs = golden_logs(spark)
    logs["conn"] = logs["conn"].unionByName(log_table(spark, "conn", [dict(id_resp_p=4444, dataset="baseline")]))
    rows = ho.host_log_rows(logs)
    assert {r["ip"] for r in ho.host_features(rows).collect()} == {"A", "B", "C"}
    assert {r["id_resp_p"]: r["row_count"] for r in ho.rare_ports(rows).collect()}[4444] == 2


@pytest.mark.parametrize("text,want", [(None, 0.0), ("", 0.0), ("aaaa", 0.0), ("ab", 1.0), ("abcd", 2.0),
                                       ("google.com", 2.646439), ("aééa", 1.0)])
def test_char_entropy(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(fc.char_entropy(F.col("s"))).first()[0]
    assert got == pytest.approx(want, abs=1e-6)


def test_byte_histograms_of_a_batch_share_one_block():
    shares = byte_histogram.func(pa.array([b"aab", None, b""], pa.binary()))
    assert shares.nbytes < 3 * 256 * 8 + 100
    assert shares[0].as_py()[97:99] == [2 / 3, 1 / 3] and shares[1].as_py() is None and shares[2].as_py() == [0.0] * 256


def test_byte_histogram_and_entropy(spark):
    rows = [("all", bytes(range(256))), ("one", b"\x07" * 50), ("empty", b"")]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {r["size"]: r for r in fo.file_static_features(df).collect()}
    assert got[256]["entropy"] == pytest.approx(8.0)
    assert all(v == pytest.approx(1 / 256) for v in got[256]["histogram"])
    assert got[50]["entropy"] == 0.0 and got[50]["histogram"][7] == 1.0
    assert got[0]["entropy"] == 0.0 and got[0]["histogram"] == [0.0] * 256


def test_static_vector_layout(spark):
    df = spark.createDataFrame([("f", b"ab")], "path string, content binary")
    vec = fo.static_feature_vectors(df).first()["features"]
    assert len(vec) == 2381 and vec[0] == 2.0 and vec[1] == pytest.approx(1.0)
    assert vec[2 + ord("a")] == pytest.approx(0.5) and sum(vec[258:]) == 0.0


def test_string_statistics(spark):
    content = b"\x00hello world\xff\x80abc\x00LONGER"
    df = spark.createDataFrame([("f", content), ("g", b"\t\n")], "path string, content binary")
    got = {r["num_strings"]: r["avg_string_length"] for r in fo.string_statistics(df).collect()}
    assert got == {2: 8.5, 0: 0.0}


def bands(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_severity_scales(spark):
    assert bands(spark, fc.anomaly_severity, [0.015, 0.05, 0.2, 1.0, 1.01, None, float("nan")]) == \
        ["normal", "low", "medium", "high", "critical", None, None]
    assert bands(spark, fc.alert_severity, [0.7, 0.71]) == ["medium", "critical"]
    assert bands(spark, fc.topology_severity, [0.3, 0.6, 0.8, 0.81]) == ["Normal", "Medium", "High", "Critical"]


def test_override_and_verdict(spark):
    assert bands(spark, fc.probability_override, [0.249, 0.25, 0.99]) == [0.249, 0.95, 0.95]
    assert bands(spark, fc.file_verdict, [0.0, None, 0.5, 0.51]) == ["Suspicious", "Suspicious", "Benign", "Malware"]


def test_threat_score(spark):
    df = spark.createDataFrame([(0.927, 0.74 / 0.26, True), (None, 0.4 / 0.6, False)], "p double, a double, i boolean")
    got = [r[0] for r in df.select(fc.threat_score(F.col("p"), F.col("a"), F.col("i"))).collect()]
    assert got == [pytest.approx(0.8912), pytest.approx(0.1)]


def test_alert_text_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (4.0,), (0.745,)], "x double")
    assert [r[0] for r in df.select(fc.round_half_up_2(F.col("x"))).collect()] == ["0.13", "4.00", "0.75"]


def test_standardize(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    means, sds = an.fit_scaler(df, ["a", "b"])
    got = df.select(*an.standardize_columns(["a", "b"], means, sds)).orderBy("z_a").collect()
    assert [tuple(r) for r in got] == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    r = rp.roc_auc(df).first()
    assert (r["auc"], r["positives"], r["negatives"]) == (0.875, 2, 2)
    one_class = spark.createDataFrame([(1, 0.3)], "label int, score double")
    assert rp.roc_auc(one_class).first()["auc"] is None


def test_extreme_host_gets_its_own_cluster(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 3, 4, 1000])], "ip string, x double")
    model = an.fit_host_model(df, cols=["x"])
    scored = {r["ip"]: r["anomaly_score"] for r in an.score_with_model(df, model, keep=["ip"]).collect()}
    assert scored["4"] == 0.0 and all(scored[k] > 0 for k in "0123")


def test_top_contributions_order(spark):
    df = spark.createDataFrame([([0.1, -0.9, 0.3, 0.0, -0.2, 0.5, 0.05],)], "c array<double>")
    top = df.select(cl.top_contributions(F.col("c"))).first()[0]
    assert [t["feature_index"] for t in top] == [0, 4, 2, 5, 1]
    assert top[-1]["shap_value"] == -0.9


def test_suspicious_cut_is_strict(spark):
    df = spark.createDataFrame([("a", 0.5, 1.0), ("b", 0.51, 1.0), ("c", float("nan"), 1.0), ("d", None, 1.0)],
                               "ip string, anomaly_score double, timestamp double")
    assert [r["ip"] for r in al.suspicious_hosts(df).collect()] == ["b"]


def test_stratified_quota_rounds_half_up(spark):
    rows = [(f"s{i}", 0) for i in range(5)] + [(f"t{i}", 1) for i in range(2)] + [("s0", 0)]
    df = spark.createDataFrame(rows, "sample_id string, label int")
    split = cl.stratified_split(df).collect()
    assert len(split) == 7
    test_by_label = {0: 0, 1: 0}
    for r in split:
        test_by_label[r["label"]] += r["side"] == "test"
    assert test_by_label == {0: 1, 1: 0}  # round(0.2 * 5) = 1, round(0.2 * 2) = 0
    again = {r["sample_id"]: r["side"] for r in cl.stratified_split(df.repartition(3)).collect()}
    assert again == {r["sample_id"]: r["side"] for r in split}


def test_entropy_is_finite_for_unicode(spark):
    got = spark.createDataFrame([("münchen-\U0001F600.test",)], "s string").select(
        fc.char_entropy(F.col("s"))).first()[0]
    assert math.isfinite(got) and got > 0


def test_iso_text_of_run_time(spark):
    df = spark.createDataFrame([(1773014400.0,), (1773014400.25,)], "t double")
    got = [r[0] for r in df.select(fc.epoch_to_iso(F.col("t"))).collect()]
    assert got == ["2026-03-09T00:00:00+00:00", "2026-03-09T00:00:00.250000+00:00"]
