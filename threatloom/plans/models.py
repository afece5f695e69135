"""Jobs that train, save, reload and apply the models."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.operators import anomaly as an
from threatloom.operators import classifier as cl
from threatloom.operators import files as fo
from threatloom.operators import reports as rp
from threatloom.operators import scores as sc
from threatloom.operators.common import first_row
from threatloom.plans.hosts import checkpointed_host_features
from threatloom.session import new_run_dir, table_path, warehouse_dir
from threatloom.sources import schemas, sinks
from threatloom.sources.logs import read_table

#: Default run time stamped on published rows (2026-03-09T00:00:00Z).
DEFAULT_RUN_TS = 1773014400.0


#: Reference SQL of the training matrix: labelled rows with the 2381 feature
#: columns gathered into one float array in column order.
TRAINING_MATRIX_SQL = (
    "SELECT sample_id, CAST(label AS INTEGER) AS label, CAST(["
    + ", ".join(f"feat_{i:04d}" for i in range(fo.VECTOR_WIDTH))
    + "] AS FLOAT[]) AS features FROM training_samples WHERE label IN (0, 1)"
)


def _samples(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "training_samples")


def training_matrix(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Labelled (sample_id, label, features) rows of the training table.

    The ordered feature names are recorded beside the models trained on this
    table (``<model root>/feature_names``), one row per position.
    """
    matrix, names = cl.training_matrix(_samples(spark, tables))
    record_feature_names(spark, names, f"{_model_root(spark, tables, out_dir)}/feature_names")
    return matrix


def record_feature_names(spark: SparkSession, names: list[str], path: str) -> str:
    """Write the ordered feature names as a new version of a (position, name) table."""
    df = spark.createDataFrame(list(enumerate(names)), "position int, name string").coalesce(1)
    return sinks.write_snapshot(df, path)


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """80/20 split per class, copies kept together."""
    return cl.stratified_split(_samples(spark, tables))


def _fingerprint(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(p)
    key = f"{fs.makeQualified(p).toString()}|{st.getLen()}|{st.getModificationTime()}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def _model_root(spark: SparkSession, tables: str, out_dir: str | None) -> str:
    root = out_dir or warehouse_dir(spark)
    fp = _fingerprint(spark, table_path(tables, "training_samples"))
    return f"{root}/models/file_classifier/{fp}"


def with_side(rows: DataFrame, split: DataFrame) -> DataFrame:
    """Add each sample's ``side`` of the split to its features.

    The two are joined by a shuffle: arrays are taken for small when a join is
    planned, and the whole matrix would be sent to all tasks through the driver.
    """
    return rows.join(split.select("sample_id", "side").hint("shuffle_hash"), "sample_id")


def _split_rows(samples: DataFrame):
    """Labelled rows with their side, materialised once; then train, test,
    and the fit and validation parts of the train side."""
    matrix, names = cl.training_matrix(samples)
    split = cl.stratified_split(samples)
    rows = with_side(matrix, split).checkpoint(eager=True)
    train = rows.where(F.col("side") == "train").drop("side")
    test = rows.where(F.col("side") == "test").drop("side")
    inner = cl.stratified_split(train.select("sample_id", "label"), seed=cl.SEED + 1)
    tv = with_side(train, inner)
    fit = tv.where(F.col("side") == "train").drop("side")
    valid = tv.where(F.col("side") == "test").drop("side")
    return names, train, test, fit, valid


def classifier_training_run(spark: SparkSession, tables: str, out_dir: str | None = None,
                            max_trees: int = cl.MAX_TREES) -> DataFrame:
    """Train the boosted-tree file classifier, evaluate it on the test fifth, save it.

    Validation rows for early stopping are a stratified fifth of the
    training side; the test side is never seen during fitting.
    """
    samples = _samples(spark, tables)
    names, train, test, fit, valid = _split_rows(samples)
    path = new_run_dir(_model_root(spark, tables, out_dir), "runs")
    clf = cl.train_classifier(fit, valid, path, names, max_trees=max_trees)
    pred = cl.predict_raw(clf, test)
    auc = first_row(rp.roc_auc(pred.select("label", F.col("raw_prob").alias("score"))))
    sides = {r["side"]: r["n"] for r in train.select(F.lit("train").alias("side")).unionByName(
        test.select(F.lit("test").alias("side"))).groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return spark.createDataFrame(
        [(auc["auc"] if auc else None, int(sides.get("train", 0)), int(sides.get("test", 0)), clf.trees, len(names))],
        "auc double, train_rows long, test_rows long, trees int, feature_count int")


def trained_classifier(spark: SparkSession, tables: str, out_dir: str | None = None) -> cl.FileClassifier:
    """The newest finished classifier trained on this training table, training one if none."""
    base = f"{_model_root(spark, tables, out_dir)}/runs"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            meta = jvm.org.apache.hadoop.fs.Path(st.getPath(), "meta/_SUCCESS")
            if fs.exists(meta):
                done.append((fs.getFileStatus(meta).getModificationTime(), st.getPath().toString()))
    if not done:
        classifier_training_run(spark, tables, out_dir)
        return trained_classifier(spark, tables, out_dir)
    return cl.FileClassifier.load(spark, max(done)[1])


def _scorer_names(width: int) -> list[str]:
    return [f"feat_{i:04d}" for i in range(width)]


def _file_inputs(spark: SparkSession, tables: str, width: int):
    carved = read_table(spark, tables, "extracted_files", schemas.EXTRACTED_FILES)
    feats = fo.file_static_features(carved).checkpoint(eager=True)
    vectors = feats.select("sha256", fo.static_vector(F.col("size"), F.col("entropy"), F.col("histogram"), width)
                           .alias("features"))
    return feats, vectors


def explain_predictions(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """TreeSHAP contributions of every slot to each distinct file's log-odds."""
    clf = trained_classifier(spark, tables, out_dir)
    cl.check_compatible(clf, _scorer_names(fo.VECTOR_WIDTH))
    _, vectors = _file_inputs(spark, tables, fo.VECTOR_WIDTH)
    return cl.explain(clf.ensemble(spark), vectors)


def file_scoring_run(spark: SparkSession, tables: str, run_ts: float = DEFAULT_RUN_TS,
                     out_dir: str | None = None) -> DataFrame:
    """Score and explain each distinct carved file; upsert into the scores table."""
    root = out_dir or warehouse_dir(spark)
    clf = trained_classifier(spark, tables, out_dir)
    cl.check_compatible(clf, _scorer_names(fo.VECTOR_WIDTH))
    feats, vectors = _file_inputs(spark, tables, fo.VECTOR_WIDTH)
    scored = cl.score_files(clf, vectors, feats, run_ts)
    run = new_run_dir(root, "file_scoring_run")
    scored.write.parquet(run)
    published = spark.read.parquet(run)
    sc.upsert_scores(spark, published.select("sha256", "malware_prob", "shap_explanations", "model_version",
                                             "timestamp"), f"{root}/ml_scores", whole_rows=True)
    return published


def model_roundtrip(spark: SparkSession, tables: str, out_dir: str | None = None,
                    max_trees: int = cl.MAX_TREES) -> DataFrame:
    """Save the classifier and the host scaler and centres, reload them, rescore.

    One row per model: its version, feature count, rows scored and the
    largest score difference between the model as fitted and as reloaded.
    """
    root = out_dir or warehouse_dir(spark)
    names, _, test, fit, valid = _split_rows(_samples(spark, tables))
    clf = cl.train_classifier(fit, valid, new_run_dir(_model_root(spark, tables, out_dir), "runs"), names, max_trees=max_trees)
    before = cl.predict_raw(clf, test).select("sample_id", F.col("raw_prob").alias("a"))
    again = cl.FileClassifier.load(spark, clf.path)
    after = cl.predict_raw(again, test).select("sample_id", F.col("raw_prob").alias("b"))
    c = first_row(before.join(after, "sample_id").agg(F.count(F.lit(1)).alias("n"),
                                                      F.max(F.abs(F.col("a") - F.col("b"))).alias("d")))
    feats = checkpointed_host_features(spark, tables)
    host = an.fit_host_model(feats)
    path = new_run_dir(root, "models/host_model")
    host.save(spark, path)
    loaded = an.HostModel.load(spark, path)
    s1 = an.score_with_model(feats, host, keep=["ip"]).select("ip", F.col("anomaly_score").alias("a"))
    s2 = an.score_with_model(feats, loaded, keep=["ip"]).select("ip", F.col("anomaly_score").alias("b"))
    h = first_row(s1.join(s2, "ip").agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("a") - F.col("b"))).alias("d")))
    return spark.createDataFrame(
        [("file_classifier", again.model_version, len(again.feature_names), int(c["n"]), float(c["d"] or 0.0)),
         ("host_scaler_and_centres", loaded.version, len(loaded.features), int(h["n"]), float(h["d"] or 0.0))],
        "model string, model_version string, feature_count int, rows_scored long, max_abs_difference double")
