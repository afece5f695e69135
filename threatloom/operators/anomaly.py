"""Host anomaly scoring: standardize, cluster, measure distance, grade.

Fitting and scoring are separate.  Fitting reduces the host table to a few
numbers (per-feature mean and sample deviation, k centres), which are small
by construction and are read on the driver.  Scoring is then a pure column
expression -- the same in batch and in streaming, with no Python in the plan.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatloom.functions.columns import anomaly_severity
from threatloom.operators.common import first_row
from threatloom.operators.hosts import FEATURE_COLUMNS
from threatloom.sources.sinks import read_snapshot, write_snapshot

#: Clustering settings of the host scorer.
KMEANS_K = 2
KMEANS_MAX_ITER = 50


@dataclass
class HostModel:
    """A fitted host scorer: feature order, scaler and cluster centres."""

    features: list[str]
    means: list[float]
    sds: list[float]
    centres: list[list[float]] = field(default_factory=list)
    iterations: int = 0
    version: str = "kmeans-1"

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "HostModel":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the model as a new version of a one-row table under ``path``."""
        df = spark.createDataFrame([(self.version, self.to_json())], "version string, model string").coalesce(1)
        return write_snapshot(df, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HostModel":
        """The newest model saved under ``path``."""
        snap = read_snapshot(spark, path)
        row = first_row(snap) if snap is not None else None
        if row is None:
            raise FileNotFoundError(f"no host model at {path}")
        return cls.from_json(row["model"])


def fit_scaler(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> tuple[list[float], list[float]]:
    """Per-column mean and sample standard deviation, in one aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}")]
    row = first_row(df.agg(*aggs))
    means = [float(row[f"m_{c}"]) if row and row[f"m_{c}"] is not None else 0.0 for c in cols]
    sds = []
    for c in cols:
        s = row[f"s_{c}"] if row else None
        sds.append(float(s) if s is not None and not math.isnan(s) else 0.0)
    return means, sds


def standardize_columns(cols: Sequence[str], means: Sequence[float], sds: Sequence[float],
                        prefix: str = "z_") -> list[Column]:
    """z = (x - mean) / sd per column; 0 when sd is 0 (constant or single row)."""
    out = []
    for c, m, s in zip(cols, means, sds):
        z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
        out.append(z.alias(f"{prefix}{c}"))
    return out


def _farthest(data: DataFrame, vec_cols: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[float, list[float]]:
    """Distance and values of the row farthest from its nearest centre; ties go to the greater values."""
    row = first_row(assign_clusters(data, vec_cols, centres).agg(
        F.max(F.struct("distance", F.array(*vec_cols).alias("point"))).alias("far")))["far"]
    return row["distance"], [float(x) for x in row["point"]]


def _start_centres(data: DataFrame, vec_cols: Sequence[str], k: int) -> list[list[float]]:
    """First centres: the row farthest from the mean, then always the one farthest from those chosen.

    They differ as long as the rows do, and do not depend on how rows are partitioned.
    """
    means = first_row(data.agg(*[F.avg(c).alias(c) for c in vec_cols]))
    centres = [_farthest(data, vec_cols, [[float(means[c]) for c in vec_cols]])[1]]
    while len(centres) < k:
        centres.append(_farthest(data, vec_cols, centres)[1])
    return centres


def fit_kmeans(df: DataFrame, vec_cols: Sequence[str], k: int = KMEANS_K,
               max_iter: int = KMEANS_MAX_ITER) -> tuple[list[list[float]], int]:
    """Fit k-means and return centres ordered by coordinates, plus iterations.

    Starts from centres that the data alone decide, so the fit is the same
    however the rows are partitioned.  Each step is one aggregate with a row
    per cluster; steps end when the centres stand still, so every centre is
    the mean of the rows nearest to it, or after ``max_iter``.  A cluster that
    loses all its rows starts anew at the row farthest from its centre, so
    none is empty while there are ``k`` different rows.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in vec_cols]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if data.isEmpty():
            return [[0.0] * len(vec_cols)] * k, 0
        centres, steps, moved = _start_centres(data, vec_cols, k), 0, True
        while moved and steps < max_iter:
            rows = assign_clusters(data, vec_cols, centres).groupBy("cluster").agg(*[F.avg(c).alias(c) for c in vec_cols]).collect()
            means = {r["cluster"]: [float(r[c]) for c in vec_cols] for r in rows}
            new = [means.get(i) for i in range(k)]
            for i in range(k):
                if new[i] is None:
                    gap, point = _farthest(data, vec_cols, [c for c in new if c is not None])
                    new[i] = point if gap > 0 else centres[i]
            moved = any(abs(x - y) > 1e-9 for a, b in zip(new, centres) for x, y in zip(a, b))
            centres, steps = new, steps + 1
    finally:
        data.unpersist()
    return sorted(centres), steps


def _sq_dist(vec: Sequence[Column], centre: Sequence[float]) -> Column:
    terms = [(v - F.lit(c)) * (v - F.lit(c)) for v, c in zip(vec, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def assign_clusters(df: DataFrame, vec_cols: Sequence[str], centres: Sequence[Sequence[float]],
                    cluster_col: str = "cluster", distance_col: str = "distance") -> DataFrame:
    """Nearest centre (ties to the lower index) and Euclidean distance to it."""
    vec = [F.col(c) for c in vec_cols]
    d2 = [_sq_dist(vec, c) for c in centres]
    best_d2 = F.least(*d2) if len(d2) > 1 else d2[0]
    cluster = None
    for i, d in enumerate(d2):
        cond = d == best_d2
        cluster = F.when(cond, F.lit(i)) if cluster is None else cluster.when(cond, F.lit(i))
    return df.withColumn(cluster_col, cluster.cast("int")).withColumn(distance_col, F.sqrt(best_d2))


def with_cluster_sizes(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Add ``cluster_size``; the per-cluster counts have at most k rows."""
    sizes = df.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("cluster_size"))
    return df.join(F.broadcast(sizes), on=cluster_col, how="left")


def fit_host_model(features: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS, key: str = "ip",
                   k: int = KMEANS_K, max_iter: int = KMEANS_MAX_ITER,
                   version: str = "kmeans-1") -> HostModel:
    """Fit the scaler and the k-means centres on a host feature table."""
    means, sds = fit_scaler(features, cols)
    z = features.select(key, *standardize_columns(cols, means, sds))
    zcols = [f"z_{c}" for c in cols]
    centres, iters = fit_kmeans(z, zcols, k=k, max_iter=max_iter)
    return HostModel(list(cols), means, sds, centres, iters, version)


def score_with_model(features: DataFrame, model: HostModel, keep: Sequence[str] = ()) -> DataFrame:
    """Standardize with the model's scaler, assign the nearer centre, grade.

    Output keeps ``keep`` columns, the z columns, cluster, anomaly_score and
    severity.  Pure column expressions: usable on streams unchanged.
    """
    zcols = [f"z_{c}" for c in model.features]
    z = features.select(*keep, *standardize_columns(model.features, model.means, model.sds))
    scored = assign_clusters(z, zcols, model.centres, distance_col="anomaly_score")
    return scored.withColumn("severity", anomaly_severity(F.col("anomaly_score")))


def baseline_deviation(features: DataFrame, model: HostModel) -> DataFrame:
    """Add ``deviation`` from the model's means, in its standard deviations, and the ``top_feature`` that departs most.

    The scores need no other row, so a host's deviation does not depend on who else was
    captured.  Equal departures go to the first feature.
    """
    z = F.array(*standardize_columns(model.features, model.means, model.sds))
    names = F.array(*[F.lit(c) for c in model.features])
    return (features.withColumn("_z", z)
            .withColumn("deviation", F.sqrt(F.aggregate("_z", F.lit(0.0), lambda total, x: total + x * x)))
            .withColumn("_size", F.transform("_z", F.abs))
            .withColumn("top_feature", F.get(names, (F.array_position("_size", F.array_max("_size")) - 1).cast("int")))
            .drop("_z", "_size"))


def label_centroid_distance(z: DataFrame, vec_cols: Sequence[str], centres: Mapping[int, Sequence[float]],
                            label_col: str = "label") -> DataFrame:
    """Distance to the centre of the row's own label, and the nearer label.

    ``centres`` maps a label to a centre.  The nearest label goes to the
    smaller label on a tie, and is 0 when only one label has a centre.
    """
    vec = [F.col(c) for c in vec_cols]
    labels = sorted(centres)
    d2 = {lab: _sq_dist(vec, centres[lab]) for lab in labels}
    own = None
    for lab in labels:
        cond = F.col(label_col) == F.lit(lab)
        own = F.when(cond, d2[lab]) if own is None else own.when(cond, d2[lab])
    if len(labels) > 1:
        best = F.least(*d2.values())
        nearest = None
        for lab in labels:
            cond = d2[lab] == best
            nearest = F.when(cond, F.lit(lab)) if nearest is None else nearest.when(cond, F.lit(lab))
    else:
        nearest = F.lit(0)
    return z.select("ip", F.col(label_col).cast("int").alias("label"), F.sqrt(own).alias("distance"),
                    nearest.cast("int").alias("nearest_label"))


#: Stored feature names of the anomaly history, in the same order as the model features.
STORED_FEATURES = ("num_connections", "unique_dst_ips", "avg_bytes_sent", "avg_bytes_received",
                   "dns_entropy", "rare_ports_count")


def anomaly_records(scored: DataFrame, run_ts: float) -> DataFrame:
    """Rows for the host score history: ip, score, severity, features struct, time.

    Note that avg_bytes_sent and avg_bytes_received hold per-host **totals**,
    which is what the history has always stored under those names.
    """
    feats = F.struct(
        F.col("num_connections").cast("long").alias("num_connections"),
        F.col("unique_dst_ips").cast("long").alias("unique_dst_ips"),
        F.col("avg_bytes_sent").cast("double").alias("avg_bytes_sent"),
        F.col("avg_bytes_received").cast("double").alias("avg_bytes_received"),
        F.col("dns_entropy").cast("double").alias("dns_entropy"),
        F.col("rare_ports_count").cast("long").alias("rare_ports_count"),
    )
    return scored.select("ip", "anomaly_score", "severity", feats.alias("features"),
                         F.lit(float(run_ts)).cast(T.DoubleType()).alias("timestamp"))
