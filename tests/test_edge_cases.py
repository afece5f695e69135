"""Reruns, empty inputs and odd values, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from threatloom.functions.columns import date_or_instant, iso_instant
from threatloom.operators import anomaly as an
from threatloom.operators.files import file_catalog
from threatloom.operators.reports import _hex64
from threatloom.operators.scores import read_scores, upsert_scores
from threatloom.plans import hosts
from threatloom.sources import schemas
from threatloom.sources.buckets import BucketTable
from threatloom.sources.logs import dataset_stats, read_log_tables


def test_clusters_do_not_depend_on_partitions(spark):
    feats = hosts.windowed_host_features(spark, data_dir("sf0.001")).toPandas()
    cols = ["conn_count", "unique_dest_ips", "total_orig_bytes"]
    df = spark.createDataFrame(feats[cols].astype(float))
    fits = [an.fit_kmeans(df.repartition(n), cols) for n in (1, 4, 8)]
    for centres, steps in fits[1:]:
        assert steps == fits[0][1]
        assert [x for c in centres for x in c] == pytest.approx([x for c in fits[0][0] for x in c])


def test_partial_dates_are_not_instants(spark):
    texts = ["2026", "2026-03", "12:30", "2026-03-02T10:00:00\n", "2026-03-02", "2026-03-02T10:00:00+00:00", "2026-03-02 10:00:00.5Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for parse in (iso_instant, date_or_instant):
        assert [r[0] is not None for r in df.select(parse(F.col("t"))).collect()] == [False] * 4 + [True] * 3


def test_hash_shape_allows_no_line_end(spark):
    df = spark.createDataFrame([("a" * 64,), ("a" * 64 + "\n",)], "h string")
    assert [r[0] for r in df.select(_hex64(F.col("h"))).collect()] == [True, False]


def test_empty_log_has_a_row_of_zeros(spark):
    logs = dict(read_log_tables(spark, data_dir("sf0.001")))
    logs["dns"] = logs["dns"].limit(0)
    got = {r["logtype"]: r["total"] for r in dataset_stats(logs).collect()}
    assert got["dns"] == 0 and got["all"] == sum(v for k, v in got.items() if k != "all")


def test_repeated_hosts_of_a_transfer_count_once(spark):
    schema = schemas.table_schema("files")
    row = {f.name: None for f in schema.fields} | {"fuid": "F1", "tx_hosts": ["a", "a"], "rx_hosts": ["b"]}
    files = spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)
    assert file_catalog(files, spark.createDataFrame([], schemas.EXTRACTED_FILES)).count() == 1


def test_upserting_the_same_scores_twice_changes_nothing(spark, scratch):
    writes = spark.read.parquet(f"{data_dir('sf0.001')}/score_writes.parquet")
    assert upsert_scores(spark, writes, f"{scratch}/scores")
    assert not upsert_scores(spark, writes, f"{scratch}/scores")
    assert read_scores(spark, f"{scratch}/scores").agg(F.sum("writes")).first()[0] == writes.count()


def test_grown_write_log_counts_each_write_once(spark, scratch):
    log = [("a", 0.5, None, "m1", 1.0), ("a", 0.5, None, "m1", 1.0), ("b", 0.2, None, None, 2.0), ("a", None, None, "m2", 3.0)]
    table = f"{scratch}/scores"
    for n in (1, 2, 3, 3, 4):
        upsert_scores(spark, spark.createDataFrame(log[:n], schemas.SCORE_WRITES), table)
    upsert_scores(spark, spark.createDataFrame(log[:1], schemas.SCORE_WRITES), table)
    rows = {r["sha256"]: (r["malware_prob"], r["model_version"], r["timestamp"], r["writes"]) for r in read_scores(spark, table).collect()}
    assert rows == {"a": (0.5, "m2", 3.0, 3), "b": (0.2, None, 2.0, 1)}


def test_scoring_run_replaces_rows_as_a_whole(spark, scratch):
    table, run = f"{scratch}/scores", lambda *rows: spark.createDataFrame(rows, schemas.SCORE_WRITES)
    assert upsert_scores(spark, run(("a", 0.95, [(1, 0.5)], "old", 5.0), ("b", 0.1, None, "old", 5.0)), table, whole_rows=True)
    assert upsert_scores(spark, run(("a", 0.10, None, "new", 5.0)), table, whole_rows=True)
    assert not upsert_scores(spark, run(("a", 0.10, None, "new", 5.0)), table, whole_rows=True)
    assert not upsert_scores(spark, run(("a", 0.99, None, "late", 4.0)), table, whole_rows=True)
    rows = {r["sha256"]: tuple(r)[1:] for r in read_scores(spark, table).collect()}
    assert rows == {"a": (0.10, None, "new", 5.0, 2), "b": (0.1, None, "old", 5.0, 1)}


def test_upsert_writes_only_the_buckets_it_touches(spark, scratch):
    table = f"{scratch}/scores"
    writes = [(f"h{i}", 0.1, None, "m", 1.0) for i in range(300)]
    upsert_scores(spark, spark.createDataFrame(writes, schemas.SCORE_WRITES), table)
    before = BucketTable(spark, table).folders
    upsert_scores(spark, spark.createDataFrame([("h7", 0.2, None, "m", 2.0)], schemas.SCORE_WRITES), table)
    after = BucketTable(spark, table).folders
    assert before.keys() == after.keys() and sum(before[k] != after[k] for k in after) == 2  # its scores and its writes
    assert read_scores(spark, table).count() == 300


def test_clusters_of_symmetric_rows_are_not_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,)], "z double")
    fits = [an.fit_kmeans(df.repartition(n), ["z"])[0] for n in (1, 4, 8)]
    assert fits[0] == fits[1] == fits[2]
    sizes = an.assign_clusters(df, ["z"], fits[0]).groupBy("cluster").count().collect()
    assert sorted(r["count"] for r in sizes) == [1, 3]


def test_no_cluster_is_empty_while_rows_differ(spark):
    rows = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 3 + [(9.0, 9.0), (9.0, 8.0), (4.0, 4.0), (-7.0, 2.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    for k in range(2, 7):
        centres, _ = an.fit_kmeans(df, ["x", "y"], k)
        found = an.assign_clusters(df, ["x", "y"], centres).groupBy("cluster").agg(F.avg("x"), F.avg("y")).collect()
        assert sorted([list(r)[1:] for r in found]) == [[pytest.approx(v) for v in c] for c in centres]


def test_log_tables_with_dotted_names_load_the_same_rows(spark, scratch):
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/conn_log.parquet")
    dotted = stored.toDF(*[c.replace("id_", "id.", 1) if c.startswith("id_") else c for c in stored.columns])
    dotted.write.parquet(f"{scratch}/conn_log.parquet")
    mine = read_log_tables(spark, scratch, ("conn",))["conn"]
    plain = read_log_tables(spark, data_dir("sf0.001"), ("conn",))["conn"]
    assert mine.schema == plain.schema
    assert mine.exceptAll(plain).isEmpty() and plain.exceptAll(mine).isEmpty()
    dotted.withColumn("id_orig_h", F.lit("other")).write.parquet(f"{scratch}/both/conn_log.parquet")
    with pytest.raises(ValueError, match="id_orig_h"):
        read_log_tables(spark, f"{scratch}/both", ("conn",))
