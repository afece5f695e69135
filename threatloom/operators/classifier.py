"""The file classifier: training matrix, split, boosted trees, scoring.

Training uses MLlib's gradient-boosted trees.  Early stopping on validation
AUC (keep the tree count with the best AUC, stop after ``patience`` trees
without gain) is done by fitting a batch of trees once, scoring every prefix
of the ensemble on the validation rows in one Spark job, and keeping the
best number of first trees -- a boosted tree depends on earlier ones only.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatloom.functions.columns import file_verdict, probability_override
from threatloom.operators.common import first_row, rank_within_groups, stored_step
from threatloom.operators.trees import (
    Ensemble, expected_value, margin, prefix_margins, read_mllib_ensemble, shap_values)

#: Classifier settings: learning rate, tree cap, patience, seed, depth.
LEARNING_RATE = 0.05
MAX_TREES = 1000
PATIENCE = 50
SEED = 42
MAX_DEPTH = 5

#: Share of samples held out for testing (and, within training, for validation).
TEST_FRACTION = 0.2

#: Training rows per partition when fitting (a row is about 19 KB of features).
ROWS_PER_PARTITION = 2_500

#: Number of contributions kept per explanation.
TOP_K = 5


def label_column(df: DataFrame) -> str:
    """The label column, found by name without regard to case."""
    for c in df.columns:
        if c.lower() == "label":
            return c
    raise ValueError("no label column")


def feature_columns(df: DataFrame, key: str = "sample_id") -> list[str]:
    """All columns except the key and the label, in file order."""
    lab = label_column(df)
    return [c for c in df.columns if c not in (key, lab)]


def training_matrix(samples: DataFrame, key: str = "sample_id") -> tuple[DataFrame, list[str]]:
    """(sample_id, label, features array<float>) rows with label 0 or 1, and the feature names."""
    lab = label_column(samples)
    cols = feature_columns(samples, key)
    # one SQL expression instead of thousands of Column objects keeps planning cheap
    quoted = ", ".join(f"`{c}`" for c in cols)
    out = (samples.where(F.col(lab).isin(0, 1))
           .selectExpr(f"`{key}` AS sample_id", f"CAST(`{lab}` AS INT) AS label",
                       f"CAST(array({quoted}) AS array<float>) AS features"))
    return out, cols


def stratified_split(samples: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED,
                     key: str = "sample_id") -> DataFrame:
    """(sample_id, label, side): exactly round(fraction * n) test samples per label.

    Copies of a sample count once.  Samples are ordered within their label
    by a seeded hash of the id, so the split depends on neither row order
    nor partitioning.  Half rounds up.
    """
    lab = label_column(samples)
    distinct = (samples.where(F.col(lab).isin(0, 1))
                .select(F.col(key).alias("sample_id"), F.col(lab).cast("int").alias("label")).distinct()
                .withColumn("_h", F.xxhash64(F.lit(seed), F.col("sample_id"))))
    sizes = distinct.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    quota = F.floor(F.col("_n") * F.lit(fraction) + F.lit(0.5))
    ranked = rank_within_groups(distinct, "label", ["_h", "sample_id"])
    return (ranked.join(F.broadcast(sizes), "label")
            .select("sample_id", "label",
                    F.when(F.col("group_rank") <= quota, F.lit("test")).otherwise(F.lit("train")).alias("side")))


def exact_auc(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group (ties count half), with class counts.

    Counts per (by, score) are range-partitioned in that order, all groups at once.
    The negatives below a score are those below it in its partition plus those of the
    same group in earlier partitions, so no group is ever sorted in one task.
    """
    keys = list(by)
    if not keys:
        raise ValueError("exact_auc needs grouping columns")
    g = df.groupBy(*keys, score).agg(F.count_if(F.col(label) == 1).alias("_p"),
                                     F.count_if(F.col(label) == 0).alias("_n"))
    g = stored_step(g.repartitionByRange(*keys, score).withColumn("_part", F.spark_partition_id()), "score-counts")
    parts = g.groupBy(*keys, "_part").agg(F.sum("_n").alias("_all"))
    earlier = F.sum("_all").over(Window.partitionBy(*keys).orderBy("_part")) - F.col("_all")
    w = Window.partitionBy(*keys, "_part").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    g = (g.withColumn("_here", F.coalesce(F.sum("_n").over(w), F.lit(0)))
         .join(parts.withColumn("_earlier", earlier), [*keys, "_part"]).withColumn("_below", F.col("_here") + F.col("_earlier")))
    agg = g.groupBy(*keys).agg(F.sum(F.col("_p") * (F.col("_below") + F.col("_n") / 2.0)).alias("_u"),
                               F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"))
    return agg.select(*keys, F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                    F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc"),
                      F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"))


@dataclass
class FileClassifier:
    """A saved classifier: MLlib model folder plus feature names and version."""

    path: str
    feature_names: list[str]
    model_version: str
    trees: int
    #: The model as fitted, while the process that trained it still holds it.
    fitted: GBTClassificationModel | None = None

    def model(self) -> GBTClassificationModel:
        if self.fitted is not None:
            return self.fitted.copy()
        return GBTClassificationModel.load(f"{self.path}/gbt")

    def ensemble(self, spark: SparkSession) -> Ensemble:
        return read_mllib_ensemble(spark, f"{self.path}/gbt")

    def save_metadata(self, spark: SparkSession) -> None:
        meta = json.dumps({"feature_names": self.feature_names, "model_version": self.model_version,
                           "trees": self.trees})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.parquet(f"{self.path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FileClassifier":
        meta = json.loads(first_row(spark.read.parquet(f"{path}/meta"))["meta"])
        return cls(path, meta["feature_names"], meta["model_version"], int(meta["trees"]))


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector(F.col("features").cast("array<double>")))


def _fit(train: DataFrame, trees: int, seed: int, depth: int, rate: float) -> GBTClassificationModel:
    gbt = GBTClassifier(featuresCol="vec", labelCol="dlabel", maxIter=trees, stepSize=rate, seed=seed,
                        maxDepth=depth, subsamplingRate=1.0)
    return gbt.fit(train)


def first_trees(model: GBTClassificationModel, count: int) -> GBTClassificationModel:
    """The fitted model with its first ``count`` trees only, as if no more had been fitted."""
    context = SparkSession.active().sparkContext
    ml, fitted = context._jvm.org.apache.spark.ml, model._java_obj
    trees = context._gateway.new_array(ml.regression.DecisionTreeRegressionModel, count)
    weights = context._gateway.new_array(context._jvm.double, count)
    for i, (tree, weight) in enumerate(zip(list(fitted.trees())[:count], model.treeWeights)):
        trees[i], weights[i] = tree, weight
    cut = GBTClassificationModel(ml.classification.GBTClassificationModel(fitted.uid(), trees, weights))
    return model._copyValues(cut, {model.maxIter: count})


def validation_prefix_auc(ens: Ensemble, valid: DataFrame) -> list[float]:
    """Validation AUC after each number of trees (1..T), in one Spark job."""
    t = len(ens.trees)

    def margins(batches):
        for pdf in batches:
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, 1))
            m = prefix_margins(ens, x) if len(pdf) else np.zeros((0, t))
            yield pd.DataFrame({"label": pdf["label"].to_numpy(), "m": list(m)})

    scored = valid.select("label", "features").mapInPandas(margins, "label int, m array<double>")
    exploded = scored.select("label", F.posexplode("m").alias("k", "score"))
    rows = exact_auc(exploded, ["k"]).collect()
    aucs = [float("nan")] * t
    for r in rows:
        aucs[int(r["k"])] = float(r["auc"]) if r["auc"] is not None else float("nan")
    return aucs


def best_tree_count(aucs: Sequence[float], patience: int) -> tuple[int, bool]:
    """(best count, stopped): best = first count reaching the highest AUC seen
    before ``patience`` counts pass without a strict gain."""
    best_k, best = 1, -np.inf
    for k, a in enumerate(aucs, start=1):
        if not np.isnan(a) and a > best:
            best, best_k = a, k
        if k - best_k >= patience:
            return best_k, True
    return best_k, False


def train_classifier(train: DataFrame, valid: DataFrame, path: str, feature_names: list[str],
                     max_trees: int = MAX_TREES, patience: int = PATIENCE, seed: int = SEED,
                     depth: int = MAX_DEPTH, rate: float = LEARNING_RATE) -> FileClassifier:
    """Fit boosted trees with early stopping on validation AUC and save them."""
    spark = train.sparkSession
    n = int(first_row(train.agg(F.count(F.lit(1)).alias("n")))["n"])
    # tree fitting aggregates split statistics over every partition per level;
    # partitions sized by rows (not by the cluster) keep that merge cheap
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    fit_rows = (_vectors(train).withColumn("dlabel", F.col("label").cast("double"))
                .repartition(parts).checkpoint(eager=True))
    valid = valid.checkpoint(eager=True)
    batch = min(max_trees, patience + 30)
    while True:
        model = _fit(fit_rows, batch, seed, depth, rate)
        probe = f"{path}/probe-{batch}"
        model.save(probe)
        aucs = validation_prefix_auc(read_mllib_ensemble(spark, probe), valid)
        best_k, stopped = best_tree_count(aucs, patience)
        if stopped or batch >= max_trees:
            break
        # doubling keeps all fits together within about twice the last one
        batch = min(max_trees, 2 * batch)
    final = model if best_k == batch else first_trees(model, best_k)
    final.save(f"{path}/gbt")
    clf = FileClassifier(path, list(feature_names), f"gbt-{best_k}-{uuid.uuid4().hex[:8]}", best_k, final)
    clf.save_metadata(spark)
    return clf


def predict_raw(clf: FileClassifier, rows: DataFrame) -> DataFrame:
    """Add ``raw_prob``, the model's class-1 probability."""
    model = clf.model().setFeaturesCol("vec").setProbabilityCol("_prob") \
        .setRawPredictionCol("_raw").setPredictionCol("_pred")
    out = model.transform(_vectors(rows))
    return out.withColumn("raw_prob", vector_to_array(F.col("_prob"))[1]).drop("vec", "_prob", "_raw", "_pred")


def check_compatible(clf: FileClassifier, expected_names: Sequence[str]) -> None:
    """Reject a model whose feature names or width differ from the scorer's."""
    if list(clf.feature_names) != list(expected_names):
        raise ValueError(f"model features ({len(clf.feature_names)}) do not match the scorer's "
                         f"({len(expected_names)})")


EXPLAIN_SCHEMA = T.StructType([
    T.StructField("sha256", T.StringType()),
    T.StructField("base_value", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("contributions", T.ArrayType(T.DoubleType())),
])


def explain(ens: Ensemble, vectors: DataFrame, key: str = "sha256") -> DataFrame:
    """Path-dependent TreeSHAP contributions to the class-1 log-odds, per row.

    The ensemble travels in the task closure (its size is bounded by the
    tree count and depth); rows are explained an Arrow batch at a time.
    """
    base = expected_value(ens)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            phi = shap_values(ens, x)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "base_value": base, "margin": margin(ens, x),
                                "contributions": list(phi)})

    return vectors.select(key, "features").mapInPandas(run, EXPLAIN_SCHEMA)


def top_contributions(contrib, k: int = TOP_K):
    """The ``k`` largest-magnitude entries of a contribution array.

    Ties go to the smaller index; the result lists (feature_index,
    shap_value) in ascending magnitude, so the largest comes last.
    """
    indexed = F.transform(contrib, lambda v, i: F.struct(F.abs(v).alias("a"), (-i).alias("ni"),
                                                         i.alias("feature_index"), v.alias("shap_value")))
    ordered = F.sort_array(indexed)
    n = F.size(ordered)
    top = F.slice(ordered, F.greatest(n - F.lit(k) + 1, F.lit(1)), F.least(n, F.lit(k)))
    return F.transform(top, lambda s: F.struct(s["feature_index"].cast("int").alias("feature_index"),
                                               s["shap_value"].alias("shap_value")))


def score_files(clf: FileClassifier, vectors: DataFrame, feats: DataFrame, run_ts: float) -> DataFrame:
    """Score and explain each distinct file; ``vectors`` (sha256, features)."""
    spark = vectors.sparkSession
    ens = clf.ensemble(spark)
    scored = predict_raw(clf, vectors).select("sha256", "raw_prob")
    expl = explain(ens, vectors).select("sha256", top_contributions(F.col("contributions")).alias("shap_explanations"))
    p = probability_override(F.col("raw_prob"))
    return (feats.select("sha256", "size", "entropy").join(scored, "sha256").join(expl, "sha256")
            .select("sha256", "size", "entropy", "raw_prob", p.alias("malware_prob"),
                    file_verdict(p).alias("verdict"), "shap_explanations",
                    F.lit(clf.model_version).alias("model_version"), F.lit(float(run_ts)).alias("timestamp")))
