"""Streams: restart from checkpoints, late rows, per-batch idempotence."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import diff, spark_rows
from tests.conftest import data_dir
from threatloom.operators import hosts as ho
from threatloom.operators import scores as sc
from threatloom.plans import hosts, results
from threatloom.sources import schemas
from threatloom.sources.logs import read_log_tables
from threatloom.streaming import alerts as sa
from threatloom.streaming import hosts as sh
from threatloom.streaming import logs as sl
from threatloom.streaming import state
from threatloom.streaming.sources import log_table_stream, table_stream


def _split_table(df, folder, parts):
    """Write a table as several files, in row order, so a stream sees several batches."""
    rows = df.withColumn("_i", F.monotonically_increasing_id())
    for p in range(parts):
        rows.where(F.col("_i") % parts == p).drop("_i").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def test_log_stream_restart_loses_and_repeats_nothing(spark, scratch):
    logs = read_log_tables(spark, data_dir("sf0.001"))
    land = os.path.join(scratch, "land")
    _split_table(logs["conn"], land, 3)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")

    def run(folder):
        streams = {"conn": log_table_stream(spark, folder + "/part*", "conn", max_files_per_trigger=1)}
        for q in sl.start_log_ingest(streams, table, ckpt):
            q.awaitTermination()

    # first run sees two files, the restart sees the third as well
    os.rename(os.path.join(land, "part2"), os.path.join(scratch, "held"))
    run(land)
    first = spark.read.parquet(table).count()
    os.rename(os.path.join(scratch, "held"), os.path.join(land, "part2"))
    run(land)
    run(land)
    out = spark.read.parquet(table)
    assert first < out.count() == logs["conn"].count()
    assert out.groupBy("uid", "ts", "id_resp_p").count().agg(F.sum("count")).first()[0] == logs["conn"].count()


def test_window_stream_equals_batch_with_late_rows(spark, scratch):
    tables = data_dir("sf0.001")
    logs = read_log_tables(spark, tables, ("conn", "http", "dns"))
    folders = {}
    for lt, df in logs.items():
        folders[lt] = os.path.join(scratch, lt)
        if lt == "dns":  # one log far behind the others: five files in order of time
            timed = df.withColumn("_part", F.ntile(5).over(Window.orderBy("ts")))
            for i in range(1, 6):
                timed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folders[lt], f"part{i}"))
        else:
            _split_table(df, folders[lt], 1)
    rare = ho.rare_ports(ho.host_log_rows(logs))
    out, ckpt = os.path.join(scratch, "windows"), os.path.join(scratch, "ckpt")

    def run():
        streams = {lt: log_table_stream(spark, f + "/part*", lt, max_files_per_trigger=1) for lt, f in folders.items()}
        sh.start_window_features(streams, rare, out, ckpt).awaitTermination()

    run()
    # an end-of-input row far in the future closes every window; its own window never closes
    for lt, folder in folders.items():
        schema = schemas.table_schema(lt)
        vals = {f.name: None for f in schema.fields}
        vals.update(ts=4102444800.0, uid="end", id_orig_h="end.invalid")
        spark.createDataFrame([tuple(vals[f.name] for f in schema.fields)], schema).coalesce(1) \
            .write.parquet(os.path.join(folder, "part9"))
    run()
    got = {(r["ip"], r["time_window_start"]): r for r in spark.read.parquet(out).collect()}
    want = {(r["ip"], r["time_window_start"]): r for r in hosts.windowed_host_features(spark, tables).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for c in ("conn_count", "unique_dest_ips", "rare_port_count", "label", "time_window_end"):
            assert g[c] == w[c], (k, c)
        for c in ("total_orig_bytes", "total_resp_bytes", "avg_dns_entropy"):
            assert abs(g[c] - w[c]) <= 1e-9 * max(1.0, abs(w[c])), (k, c)


def test_alert_stream_in_parts_and_replayed_equals_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(state, "MERGE_AFTER", 1)
    tables, out = data_dir("sf0.01"), f"{scratch}/state"
    names = {"files_log": schemas.table_schema("files"), "score_writes": schemas.SCORE_WRITES, "network_anomalies": schemas.NETWORK_ANOMALIES}
    intel = spark.read.parquet(f"{tables}/intel_feed.parquet")
    for name in names:
        _split_table(spark.read.parquet(f"{tables}/{name}.parquet"), f"{scratch}/{name}", 3)

    def run(checkpoint):
        streams = [table_stream(spark, f"{scratch}/{n}/part*", s, max_files_per_trigger=1) for n, s in names.items()]
        sa.start_alert_updates(sa.tagged_union(*streams), intel, out, f"{scratch}/{checkpoint}", run_ts=results.DEFAULT_RUN_TS).awaitTermination()
        return spark_rows(sa.current_alerts(spark, out))

    want = spark_rows(results.correlated_alerts(spark, tables, out_dir=f"{scratch}/batch"))
    assert diff(run("checkpoint"), want) == ([], []) and want
    # a new checkpoint sends the same micro-batches again
    assert diff(run("replay"), want) == ([], [])


def test_file_score_stream_scores_new_contents_once(spark, scratch):
    from threatloom.operators import files as fo
    from threatloom.plans.models import trained_classifier
    from threatloom.streaming import files as sf

    tables = data_dir("sf0.001")
    clf = trained_classifier(spark, tables)
    carved = spark.read.parquet(f"{tables}/extracted_files.parquet")
    land = os.path.join(scratch, "carved")
    _split_table(carved, land, 2)
    hashes = sorted(r["sha256"] for r in fo.file_identity(carved).select("sha256").distinct().collect())
    known = spark.createDataFrame([(hashes[0],)], "sha256 string")  # pretend one content was scored earlier
    out, table, ckpt = (os.path.join(scratch, n) for n in ("out", "scores", "ckpt"))

    def run():
        stream = table_stream(spark, land + "/part*", schemas.EXTRACTED_FILES, max_files_per_trigger=1)
        sf.start_file_scoring(stream, clf, known, out, table, ckpt, 1773014400.0).awaitTermination()

    run()
    run()
    from threatloom.sources import sinks
    got = sinks.read_versions(spark, out).toPandas()
    assert sorted(got["sha256"]) == hashes[1:]
    assert sc.read_scores(spark, table).count() == len(hashes) - 1


def test_json_log_stream_sets_malformed_lines_aside(spark, scratch):
    from threatloom.streaming.sources import json_log_stream

    land = os.path.join(scratch, "land")
    os.makedirs(land)
    # made-up sensor lines for the test, one of them malformed
    with open(os.path.join(land, "conn-1.log"), "w") as fh:
        fh.write('{"ts": 1.0, "uid": "C1", "id.orig_h": "10.0.0.1", "id.resp_p": 80, "orig_bytes": 5}\n')
        fh.write('{"ts": 2.0, "uid": "C2"\n')
        fh.write('{"ts": 3.0, "uid": "C3", "id.orig_h": "10.0.0.2"}\n')
    table, bad, ckpt = (os.path.join(scratch, n) for n in ("table", "bad", "ckpt"))
    for q in sl.start_log_ingest({"conn": json_log_stream(spark, land, "conn", "malicious")}, table, ckpt,
                                 quarantine=bad):
        q.awaitTermination()
    rows = spark.read.parquet(table).collect()
    assert sorted(r["uid"] for r in rows) == ["C1", "C3"] and all(r["label"] == 1 for r in rows)
    quarantined = spark.read.parquet(bad).collect()
    assert len(quarantined) == 1 and "C2" in quarantined[0]["_corrupt_record"]


def test_destinations_of_a_scanner_are_state_rows_of_their_own(spark, scratch):
    schema = schemas.table_schema("conn")
    rows = [{"ts": 1e9 + i % 7, "id_orig_h": "10.0.0.1", "id_resp_h": f"10.1.{i // 250}.{i % 250}", "orig_bytes": 1} for i in range(600)]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(f"{scratch}/in/a")
    streams = {lt: log_table_stream(spark, f"{scratch}/in/*", "conn").withColumn("query", F.lit(None).cast("string"))
               for lt in ("conn", "http", "dns")}
    rare = spark.createDataFrame([], "id_resp_p int")
    query = sh.start_window_features(streams, rare, f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    held = [s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]]
    assert max(held) == 600
