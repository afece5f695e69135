"""Isolation forest over per-host features (Liu, Ting and Zhou, 2008).

* Sampling: each host draws a seeded hash per tree; a tree's subsample is
  its ``sample_size`` hosts with the smallest hashes.  Only hosts whose
  hash falls under a generous cut are emitted for a tree, so the exploded
  table holds about ``trees * sample_size * 1.4`` rows however many hosts
  there are -- never the host-by-tree product.
* Growing: ``groupBy(tree).applyInPandas`` builds one tree per group from
  its few hundred rows.
* Scoring: the forest (at most ``trees * 2 * sample_size`` nodes) is read on
  the driver and shipped in the task closure; every host is scored in
  Arrow batches by ``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatloom.operators.common import first_row

EULER_GAMMA = 0.5772156649015329
TWO_53 = float(2 ** 53)


def average_path_length(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int):
    left, right, feat, thr, size = [], [], [], [], []

    def build(idx: np.ndarray, depth: int) -> int:
        k = len(left)
        left.append(-1)
        right.append(-1)
        feat.append(-1)
        thr.append(0.0)
        size.append(len(idx))
        if depth >= limit or len(idx) <= 1:
            return k
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return k
        q = int(rng.choice(usable))
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] < p
        feat[k], thr[k] = q, p
        left[k] = build(idx[go_left], depth + 1)
        right[k] = build(idx[~go_left], depth + 1)
        return k

    build(np.arange(x.shape[0]), 0)
    return left, right, feat, thr, size


TREE_SCHEMA = ("tree int, n int, left array<int>, right array<int>, feature array<int>, "
               "threshold array<double>, size array<long>")


def fit_forest(features: DataFrame, cols: Sequence[str], key: str = "ip", trees: int = 100,
               sample_size: int = 256, seed: int = 42) -> list[dict]:
    """Grow the forest; returns each tree as arrays (small, bounded by trees and sample size)."""
    n = int(first_row(features.agg(F.count(F.lit(1)).alias("n")))["n"])
    psi = min(sample_size, n)
    if psi == 0:
        return []
    cut = min(1.0, (psi + 6.0 * math.sqrt(psi) + 20.0) / n)
    def frac(t):
        # a uniform draw in [0, 1) per (tree, host), from a seeded hash
        return (F.xxhash64(F.lit(seed), t, F.col(key)).bitwiseAND(F.lit(2 ** 53 - 1))).cast("double") / F.lit(TWO_53)

    picks = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: frac(t) < F.lit(cut))
    exploded = (features.select(key, *[F.col(c).cast("double").alias(c) for c in cols], F.explode(picks).alias("tree"))
                .withColumn("u", frac(F.col("tree"))))
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    names = list(cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["u", key]).head(psi)
        rng = np.random.default_rng([seed, t])
        x = pdf[names].to_numpy(dtype=np.float64)
        lft, rgt, ft, th, sz = _grow(x, rng, limit)
        return pd.DataFrame({"tree": [t], "n": [len(pdf)], "left": [lft], "right": [rgt], "feature": [ft],
                             "threshold": [th], "size": [sz]})

    rows = exploded.groupBy("tree").applyInPandas(grow, TREE_SCHEMA).collect()
    return [r.asDict() for r in sorted(rows, key=lambda r: r["tree"])]


def _path_lengths(tree: dict, x: np.ndarray) -> np.ndarray:
    left, right = np.array(tree["left"]), np.array(tree["right"])
    feat, thr, size = np.array(tree["feature"]), np.array(tree["threshold"]), np.array(tree["size"])
    leaf_extra = np.array([average_path_length(s) for s in size])
    idx = np.zeros(x.shape[0], dtype=np.int64)
    depth = np.zeros(x.shape[0])
    while True:
        inner = left[idx] >= 0
        if not inner.any():
            break
        f = np.where(inner, feat[idx], 0)
        go_left = x[np.arange(x.shape[0]), f] < thr[idx]
        nxt = np.where(go_left, left[idx], right[idx])
        idx = np.where(inner, nxt, idx)
        depth = depth + inner
    return depth + leaf_extra[idx]


def score_forest(features: DataFrame, forest: list[dict], cols: Sequence[str], key: str = "ip") -> DataFrame:
    """Anomaly score 2^(-E[h] / c(psi)) per row, in (0, 1]."""
    names = list(cols)
    psi = max((t["n"] for t in forest), default=1)
    c = average_path_length(psi) or 1.0

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[names].to_numpy(dtype=np.float64)
            h = np.mean([_path_lengths(t, x) for t in forest], axis=0) if forest else np.zeros(len(pdf))
            yield pd.DataFrame({key: pdf[key].to_numpy(), "score": np.power(2.0, -h / c)})

    return (features.select(key, *[F.col(cn).cast("double").alias(cn) for cn in names])
            .mapInPandas(run, f"{key} string, score double"))
