"""Properties of the fitted models: k-means laws, TreeSHAP, isolation forest, round trips."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from threatloom.operators import anomaly as an
from threatloom.operators import classifier as cl
from threatloom.operators import iforest
from threatloom.operators.files import VECTOR_WIDTH
from threatloom.operators.hosts import FEATURE_COLUMNS
from threatloom.operators.trees import Ensemble, Tree, expected_value, margin, shap_values
from threatloom.plans import hosts, models


def test_cluster_laws(spark):
    tables = data_dir("sf0.01")
    feats = hosts.checkpointed_host_features(spark, tables)
    model = an.fit_host_model(feats)
    scored = an.score_with_model(feats, model, keep=["ip"]).toPandas()
    z = scored[[f"z_{c}" for c in FEATURE_COLUMNS]].to_numpy()
    centres = np.array(model.centres)
    d = np.sqrt(((z[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
    assert np.allclose(d[np.arange(len(z)), scored["cluster"]], d.min(1))
    assert np.allclose(scored["anomaly_score"], d.min(1))
    if model.iterations < 50:
        for k in range(len(centres)):
            members = z[scored["cluster"] == k]
            assert len(members) > 0
            assert np.allclose(members.mean(0), centres[k], atol=1e-6)
    assert (scored["anomaly_score"] >= 0).all()
    assert centres[0][0] <= centres[-1][0]


def test_cluster_hosts_query(spark):
    out = hosts.cluster_hosts(spark, data_dir("sf0.01")).toPandas()
    assert out["ip"].is_unique
    assert out.groupby("cluster").size().to_dict() == out.groupby("cluster")["cluster_size"].first().to_dict()


def _random_tree(rng, nf, depth):
    left, right, feat, thr, val, cov = [], [], [], [], [], []

    def build(d, n):
        k = len(left)
        left.append(-1), right.append(-1), feat.append(0), thr.append(0.0), val.append(rng.normal()), cov.append(n)
        if d < depth and n >= 2:
            nl = int(rng.integers(1, n))
            feat[k], thr[k] = int(rng.integers(0, nf)), float(rng.normal())
            lc = build(d + 1, nl)
            rc = build(d + 1, n - nl)
            left[k], right[k] = lc, rc
        return k

    build(0, 100)
    return Tree(*(np.array(a) for a in (left, right, feat, thr, val, cov)))


def _conditional(t, x, s):
    def go(n):
        if t.left[n] < 0:
            return t.value[n]
        f = t.feature[n]
        if f in s:
            return go(t.left[n] if x[f] <= t.threshold[n] else t.right[n])
        return (t.cover[t.left[n]] * go(t.left[n]) + t.cover[t.right[n]] * go(t.right[n])) / t.cover[n]
    return go(0)


def test_treeshap_matches_brute_force_shapley():
    rng = np.random.default_rng(7)
    nf = 4
    trees = [_random_tree(rng, nf, 4) for _ in range(3)]
    ens = Ensemble(trees, np.array([1.0, 0.05, 0.05]), 2.0)
    x = rng.normal(size=(5, nf))
    phi = shap_values(ens, x)
    for r in range(len(x)):
        want = np.zeros(nf)
        for t, w in zip(trees, ens.weights):
            for i in range(nf):
                others = [j for j in range(nf) if j != i]
                for k in range(nf):
                    for s in itertools.combinations(others, k):
                        wt = math.factorial(k) * math.factorial(nf - k - 1) / math.factorial(nf)
                        want[i] += 2 * w * wt * (_conditional(t, x[r], set(s) | {i}) - _conditional(t, x[r], set(s)))
        assert np.allclose(want, phi[r], atol=1e-9)
    assert np.allclose(expected_value(ens) + phi.sum(1), margin(ens, x), atol=1e-9)


@pytest.fixture(scope="module")
def small_classifier(spark):
    return models.trained_classifier(spark, data_dir("sf0.001"))


def test_explanations_add_up_to_the_margin(spark, small_classifier):
    out = models.explain_predictions(spark, data_dir("sf0.001")).toPandas()
    assert out["base_value"].nunique() == 1
    for _, r in out.iterrows():
        assert len(r["contributions"]) == 2381
        assert r["base_value"] + sum(r["contributions"]) == pytest.approx(r["margin"], abs=1e-6)


def test_scores_follow_the_override(spark, small_classifier):
    out = models.file_scoring_run(spark, data_dir("sf0.001")).toPandas()
    assert out["sha256"].is_unique
    for _, r in out.iterrows():
        assert r["malware_prob"] < 0.25 or r["malware_prob"] == 0.95
        assert (r["malware_prob"] >= 0.25) == (r["raw_prob"] >= 0.25)
        mags = [abs(e["shap_value"]) for e in r["shap_explanations"]]
        assert mags == sorted(mags)


def test_scorer_rejects_other_feature_layouts(small_classifier):
    with pytest.raises(ValueError):
        cl.check_compatible(small_classifier, [f"feat_{i:04d}" for i in range(100)])


def test_model_roundtrip_scores_identically(spark, small_classifier):
    out = {r["model"]: r for r in models.model_roundtrip(spark, data_dir("sf0.001")).collect()}
    assert out["file_classifier"]["max_abs_difference"] == 0.0
    assert out["file_classifier"]["feature_count"] == 2381
    assert out["host_scaler_and_centres"]["max_abs_difference"] == 0.0


def test_training_run_laws(spark):
    r = models.classifier_training_run(spark, data_dir("sf0.001"), max_trees=60).first()
    labelled = spark.read.parquet(f"{data_dir('sf0.001')}/training_samples.parquet").where("label in (0, 1)").count()
    assert r["train_rows"] + r["test_rows"] == labelled
    assert 1 <= r["trees"] <= 60 and r["feature_count"] == 2381
    assert r["auc"] is None or 0.0 <= r["auc"] <= 1.0


def test_best_tree_count_patience():
    assert cl.best_tree_count([0.5, 0.6, 0.6, 0.6], patience=2) == (2, True)
    assert cl.best_tree_count([0.5, 0.6, 0.7], patience=5) == (3, False)


def test_training_fits_once_and_keeps_the_first_trees(spark, scratch, monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(240, 3))
    rows = [(f"s{i}", int(v[0] + 0.3 * v[1] > 0), v.tolist()) for i, v in enumerate(x)]
    data = spark.createDataFrame(rows, "sample_id string, label int, features array<float>").checkpoint()
    fits, fit = [], cl._fit
    monkeypatch.setattr(cl, "_fit", lambda train, trees, *rest: fits.append((train, trees, rest)) or fit(train, trees, *rest))
    monkeypatch.setattr(cl, "validation_prefix_auc", lambda ensemble, valid: [0.6, 0.7, 0.9, 0.8, 0.8, 0.8])
    clf = cl.train_classifier(data, data, scratch, ["a", "b", "c"], max_trees=6, depth=3)
    assert clf.trees == 3 and [trees for _, trees, _ in fits] == [6]

    def scores(classifier):
        return [r["raw_prob"] for r in cl.predict_raw(classifier, data).orderBy("sample_id").collect()]

    train, _, rest = fits[0]
    again = cl.FileClassifier("", clf.feature_names, "", 3, fit(train, 3, *rest))
    assert scores(clf) == scores(cl.FileClassifier.load(spark, clf.path)) == pytest.approx(scores(again), abs=1e-12)


def test_isolation_forest_ranks_a_planted_outlier_first(spark):
    rows = [(f"h{i}", float(i % 7), float(i % 5)) for i in range(300)] + [("odd", 500.0, 900.0), ("twin", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "ip string, a double, b double")
    forest = iforest.fit_forest(df, ["a", "b"], trees=50, sample_size=64, seed=42)
    assert len(forest) == 50 and all(t["n"] == 64 for t in forest)
    scores = {r["ip"]: r["score"] for r in iforest.score_forest(df, forest, ["a", "b"]).collect()}
    assert max(scores, key=scores.get) == "odd"
    assert scores["twin"] == scores["h1"]  # identical features, identical score
    assert all(0 < s <= 1 for s in scores.values())


def test_isolation_forest_query(spark):
    out = hosts.isolation_forest(spark, data_dir("sf0.01")).toPandas()
    assert out["ip"].is_unique and ((out["score"] > 0) & (out["score"] <= 1)).all()


def test_approx_fanout_error_bounds(spark):
    from threatloom.plans import hosts as hp
    from pyspark.sql import functions as F

    tables = data_dir("sf0.1")
    approx = hp.approx_host_fanout(spark, tables)
    exact = (spark.read.parquet(f"{tables}/conn_log.parquet").where(F.col("id_orig_h").isNotNull())
             .groupBy(F.col("id_orig_h").alias("ip")).agg(F.count_distinct("id_resp_h").alias("n"),
                                                            F.count(F.lit(1)).alias("rows")))
    for r in approx.join(exact, "ip").collect():
        assert r["conn_rows"] == r["rows"]
        if r["n"] <= 10:
            assert r["approx_unique_dest"] == r["n"]
        else:
            assert abs(r["approx_unique_dest"] - r["n"]) <= 0.15 * r["n"]


def test_host_anomaly_run_laws(spark, scratch):
    from threatloom.functions.columns import anomaly_severity
    from threatloom.sources import sinks

    tables = data_dir("sf0.01")
    out = hosts.host_anomaly_run(spark, tables, run_ts=1773014400.0, out_dir=scratch)
    feats = hosts.host_features(spark, tables)
    rows = out.toPandas()
    assert rows["ip"].is_unique and len(rows) == feats.count()
    assert (rows["anomaly_score"] >= 0).all() and (rows["timestamp"] == 1773014400.0).all()
    assert rows.groupby("cluster").size().to_dict() == rows.groupby("cluster")["cluster_size"].first().to_dict()
    graded = out.select("severity", anomaly_severity(F.col("anomaly_score")).alias("want")).toPandas()
    assert (graded["severity"] == graded["want"]).all()
    same = out.join(feats, "ip").where(
        (F.col("num_connections") == F.col("conn_count")) & (F.col("unique_dst_ips") == F.col("unique_dest_ips"))
        & (F.col("avg_bytes_sent") == F.col("total_orig_bytes")) & (F.col("rare_ports_count") == F.col("rare_port_count")))
    assert same.count() == len(rows)
    history = spark.read.parquet(f"{scratch}/network_anomalies")
    assert history.count() == len(rows) and "features" in history.columns
    assert spark.read.json(sinks.latest_version(spark, f"{scratch}/exports/network_anomalies")).count() == len(rows)


def test_windowed_scores_follow_the_saved_model(spark, scratch):
    from threatloom.functions.columns import anomaly_severity
    from threatloom.streaming.hosts import score_windows

    tables = data_dir("sf0.001")
    scored = hosts.windowed_host_scores(spark, tables, out_dir=scratch)
    model = an.HostModel.load(spark, f"{scratch}/models/window_host_model")
    again = score_windows(hosts.windowed_host_features(spark, tables), model)
    assert scored.count() == again.count() == hosts.windowed_host_features(spark, tables).count()
    assert scored.exceptAll(again.select(*scored.columns)).count() == 0
    bad = scored.where(F.col("severity") != anomaly_severity(F.col("anomaly_score"))).count()
    assert bad == 0


def test_threat_analysis_reads_back_what_it_published(spark, scratch):
    from threatloom.plans.analysis import published_reports, threat_analysis_run

    tables = data_dir("sf0.001")
    rows = threat_analysis_run(spark, tables, out_dir=scratch).toPandas()
    logged = spark.read.parquet(f"{tables}/files_log.parquet").toPandas()
    pairs = {(ip, h) for hs, h in zip(logged["tx_hosts"], logged["sha256"]) if h and hs is not None for ip in hs if ip}
    assert set(zip(rows["ip"], rows["sha256"])) == pairs and len(rows) == len(pairs)
    p, a = rows["malware_prob"].fillna(0), rows["anomaly_score"].fillna(0)
    assert ((0.6 * p + 0.25 * a / (1 + a) + 0.15 * rows["intel_flag"] - rows["threat_score"]).abs() < 1e-9).all()
    assert (rows["alert"] == (rows["threat_score"] > 0.5)).all() and rows.loc[~rows["alert"], "severity"].isna().all()
    reports = published_reports(spark, tables, scratch)
    assert reports["recent_alerts"].count() == min(100, int(rows["alert"].sum()))
    assert reports["top_hosts"].count() > 0 and reports["file_report"].count() > 0
    _check_live_run(spark, tables, scratch, rows)


def _check_live_run(spark, tables, scratch, batch_rows):
    """The same inputs in several micro-batches, with stops, merges and a replay, give the same rows."""
    from threatloom.operators.anomaly import HostModel
    from threatloom.plans import models
    from threatloom.sources import schemas, sinks
    from threatloom.streaming import state, threats
    from threatloom.streaming.sources import log_table_stream, table_stream

    names = [f"{lt}_log" for lt in schemas.LOG_TYPES] + ["extracted_files"]
    land, out = f"{scratch}/land", f"{scratch}/live"
    model, clf = HostModel.load(spark, f"{scratch}/models/hosts"), models.trained_classifier(spark, tables, scratch)
    intel = spark.read.parquet(f"{tables}/intel_feed.parquet")

    def arrive(part):
        for i, name in enumerate(names):
            rows = spark.read.parquet(f"{tables}/{name}.parquet").withColumn("_i", F.monotonically_increasing_id())
            # the logs come in different orders
            rows.where(F.pmod(F.hash("_i") + i, F.lit(3)) == part).drop("_i").coalesce(1).write.mode("append").parquet(f"{land}/{name}")

    def run(checkpoint):
        logs = {lt: log_table_stream(spark, f"{land}/{lt}_log", lt, 1) for lt in schemas.LOG_TYPES}
        carved = table_stream(spark, f"{land}/extracted_files", schemas.EXTRACTED_FILES, 1)
        threats.start_threat_updates(threats.threat_updates(logs, carved), intel, model, clf, out, checkpoint, 1773014400.0).awaitTermination()
        seen = {t: sinks.read_snapshot(spark, f"{out}/{t}").toPandas() for t in ("threats", "alerts")}
        assert len(seen["alerts"]) == seen["threats"]["alert"].sum()
        return seen["threats"].sort_values(["ip", "sha256"], ignore_index=True)

    merge_after, state.MERGE_AFTER = state.MERGE_AFTER, 1
    try:
        arrive(0)
        run(f"{scratch}/checkpoint")
        arrive(1)
        arrive(2)
        got = run(f"{scratch}/checkpoint")
        pd.testing.assert_frame_equal(got, batch_rows.sort_values(["ip", "sha256"], ignore_index=True))
        pd.testing.assert_frame_equal(run(f"{scratch}/replay"), got)
        scored = spark.read.parquet(*state.StateTables(f"{out}/state", {}).parts(spark, "file_scores"))
        assert scored.count() == scored.select("sha256").distinct().count()
    finally:
        state.MERGE_AFTER = merge_after


def test_training_rows_are_split_without_sending_the_matrix_to_all_tasks(spark):
    rows = spark.createDataFrame([("a", 0, [1.0, 2.0]), ("b", 1, [3.0, 4.0])], "sample_id string, label int, features array<float>")
    split = spark.createDataFrame([("a", "train"), ("b", "test")], "sample_id string, side string")
    sided = models.with_side(rows, split)
    assert {tuple(r) for r in sided.select("sample_id", "label", "side").collect()} == {("a", 0, "train"), ("b", 1, "test")}
    assert "Broadcast" not in sided._jdf.queryExecution().executedPlan().toString()


def test_a_partition_of_training_rows_fits_a_task():
    # a double for the fit and the float it comes from, for every feature of a row
    assert cl.ROWS_PER_PARTITION * VECTOR_WIDTH * (8 + 4) <= 100_000_000
