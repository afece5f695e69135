"""Sources and sinks: round trips, reruns and empty batches."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from threatloom.operators import scores as sc
from threatloom.plans import files, results
from threatloom.sources import logs, sinks, tsv
from threatloom.sources.files import read_result_table


def _write_lines(path, records):
    with open(path, "w") as fh:
        for r in records:
            fh.write(r if isinstance(r, str) else json.dumps(r))
            fh.write("\n")


def test_json_logs_with_dotted_names_round_trip(spark, scratch):
    # made-up sensor records for the test
    cap = os.path.join(scratch, "capture")
    os.makedirs(cap)
    _write_lines(os.path.join(cap, "conn.log"), [
        {"ts": 1.5, "uid": "C1", "id.orig_h": "10.0.0.1", "id.resp_h": "10.0.0.2", "id.resp_p": 80,
         "orig_bytes": 10, "resp_bytes": 20, "conn_state": "SF"},
        "{not json",
    ])
    _write_lines(os.path.join(cap, "dns.log"), [{"ts": 2.0, "uid": "C1", "id.orig_h": "10.0.0.1", "query": "a.example"}])
    out = logs.log_scan(spark, cap, "malicious").collect()
    assert sorted(r["logtype"] for r in out) == ["conn", "dns"]
    rejects = logs.log_scan_rejects(spark, cap, "malicious").collect()
    assert [(r["logtype"], r["_corrupt_record"]) for r in rejects] == [("conn", "{not json")]
    conn = [r for r in out if r["logtype"] == "conn" and r["uid"] == "C1"][0]
    assert (conn["id_orig_h"], conn["id_resp_p"], conn["orig_bytes"], conn["label"]) == ("10.0.0.1", 80, 10.0, 1)
    dns = [r for r in out if r["logtype"] == "dns"][0]
    assert dns["orig_bytes"] == 0.0 and dns["query"] == "a.example"
    with pytest.raises(FileNotFoundError):
        logs.log_scan(spark, os.path.join(scratch, "nothing"), "baseline")


def test_sanitize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`id.orig_h` int, id_orig_h int")
    with pytest.raises(ValueError):
        logs.sanitize_columns(df)
    assert logs.sanitize_columns(spark.createDataFrame([(1,)], "`a.b` int")).columns == ["a_b"]


def test_tsv_parsing_and_quarantine(spark):
    header = "\t".join(["#fields", "ts", "uid", "id.orig_h", "id.orig_p", "id.resp_h", "id.resp_p", "proto",
                        "service", "duration", "orig_bytes", "resp_bytes", "conn_state", "history"])
    # made-up connection record for the test
    good = "\t".join(["1.5", "C1", "10.0.0.1", "5", "10.0.0.2", "80", "tcp", "(empty)", "-", "10", "-", "SF", "Sh"])
    rows = [("malicious/a.log", 1, "#separator \\x09"), ("malicious/a.log", 2, "1\tearly"),
            ("malicious/a.log", 3, header), ("malicious/a.log", 4, good),
            ("malicious/a.log", 5, good.replace("\t10\t", "\tten\t")),
            ("malicious/a.log", 6, "1.5\tC2\t10.0.0.1"), ("malicious/a.log", 7, ""),
            ("malicious/a.log", 8, good.replace("1.5", "bad", 1)),
            ("malicious/a.log", 9, good)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    valid, bad = tsv.parse_tsv_lines(lines)
    v = {r["line_no"]: r for r in valid.collect()}
    assert sorted(v) == [4, 9]
    assert v[4]["service"] == "" and v[4]["duration"] is None and v[4]["resp_bytes"] is None
    assert v[4]["dataset"] == "malicious" and v[4]["label"] == 1 and v[4]["orig_bytes"] == 10
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert sorted(reasons) == [2, 5, 6, 8]
    counts = tsv.line_counts(lines, valid).first()
    assert (counts["valid_lines"], counts["invalid_lines"], counts["header_lines"]) == (2, 4, 2)


def test_tsv_empty_marker(spark):
    lines = spark.createDataFrame([("b/x.log", 1, "#fields\tts\tuid\tservice"), ("b/x.log", 2, "1\t(empty)\t-")],
                                  "file_name string, line_no long, line string")
    fields = (("ts", "ts", "decimal"), ("uid", "uid", "text"), ("service", "service", "text"))
    row = tsv.parse_tsv_lines(lines, fields)[0].first()
    assert row["uid"] == "" and row["service"] is None


def test_snapshot_merge_keeps_older_fields(spark):
    w1 = spark.createDataFrame([("h", 0.1, "m1", 1.0)], "sha256 string, malware_prob double, model_version string, timestamp double")
    w2 = spark.createDataFrame([("h", 0.3, None, 2.0), ("h", 0.2, None, 0.5)],
                               "sha256 string, malware_prob double, model_version string, timestamp double")
    def typed(df):
        return df.withColumn("shap_explanations",
                             F.lit(None).cast("array<struct<feature_index:int,shap_value:double>>"))

    snap = sc.merge_snapshot(sc.merge_snapshot(None, typed(w1)), typed(w2)).first()
    assert (snap["malware_prob"], snap["model_version"], snap["timestamp"], snap["writes"]) == (0.3, "m1", 2.0, 3)


def test_score_upsert_is_repeatable(spark, scratch):
    a = results.score_upsert(spark, data_dir("sf0.01"), out_dir=scratch).collect()
    b = results.score_upsert(spark, data_dir("sf0.01"), out_dir=scratch).collect()
    assert sorted(map(tuple, map(lambda r: (r["sha256"], r["malware_prob"], r["writes"]), a))) == \
        sorted(map(tuple, map(lambda r: (r["sha256"], r["malware_prob"], r["writes"]), b)))


def test_empty_alert_batch_leaves_previous_alerts(spark, scratch):
    path = os.path.join(scratch, "alerts")
    full = spark.createDataFrame([("a", 1.0)], "ip string, threat_score double")
    assert sinks.replace_unless_empty(full, path) is not None
    assert sinks.replace_unless_empty(full.limit(0), path) is None
    assert sinks.read_snapshot(spark, path).count() == 1


def test_content_store_is_rerun_safe(spark, scratch):
    out = files.content_store(spark, data_dir("sf0.001"), out_dir=scratch)
    total = spark.read.parquet(f"{data_dir('sf0.001')}/extracted_files.parquet").count()
    assert out.agg(F.sum("copies")).first()[0] == total
    files.content_store(spark, data_dir("sf0.001"), out_dir=scratch)
    store = spark.read.parquet(os.path.join(scratch, "content_store"))
    assert store.count() == store.select("sha256").distinct().count() == out.count()


def test_json_export_replaces(spark, scratch):
    path = os.path.join(scratch, "export")
    sinks.export_json(spark.range(3), path)
    newest = sinks.export_json(spark.range(2), path)
    assert sinks.latest_version(spark, path).endswith(newest.rsplit("/", 1)[-1])
    assert spark.read.json(sinks.latest_version(spark, path)).count() == read_result_table(spark, path, "json").count() == 2


def test_binary_file_scan_reads_nested_files(spark, scratch):
    from threatloom.operators.files import file_static_features
    from threatloom.sources.files import binary_file_scan

    root = os.path.join(scratch, "carved", "capture")
    os.makedirs(root)
    # made-up carved files for the test
    for name, data in [("extract-1.5-HTTP-Fa", b"hello"), ("extract-2.25-HTTP-Fb", b"hello"),
                       ("extract-3.0-HTTP-Fc", bytes(range(256)))]:
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    files = binary_file_scan(spark, os.path.join(scratch, "carved"))
    assert files.count() == 3
    feats = {r["size"]: r["copies"] for r in file_static_features(files).collect()}
    assert feats == {5: 2, 256: 1}
    assert binary_file_scan(spark, os.path.join(scratch, "carved"), max_bytes=10).count() == 2


def test_result_tables_round_trip_in_any_format(spark, scratch):
    path = os.path.join(scratch, "anomalies")
    rows = spark.createDataFrame([("10.0.0.1", 0.5, 1.0)], "ip string, anomaly_score double, timestamp double")
    sinks.append_table(rows, path, fmt="json")
    sinks.append_table(rows, path, fmt="json")
    back = read_result_table(spark, path, fmt="json", schema="ip string, anomaly_score double, timestamp double")
    assert back.count() == 2


def test_command_line_lists_and_runs_jobs(spark, scratch, capsys):
    from threatloom.__main__ import jobs, main

    assert {"host_anomaly_run", "correlated_alerts", "file_scoring_run", "stream_logs"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "host_features" in capsys.readouterr().out
    out = os.path.join(scratch, "edges")
    assert main(["traffic_edges", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_published_alerts_are_those_last_published(spark, scratch):
    tables = data_dir("sf0.001")
    first = results.published_alerts(spark, tables, scratch)
    sinks.write_snapshot(first.limit(1), f"{scratch}/alerts")
    assert results.published_alerts(spark, tables, scratch).count() == 1
