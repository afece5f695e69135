"""Tree ensembles as arrays, their margins, and path-dependent TreeSHAP.

MLlib's boosted trees are read from the model's saved node table (split
feature, threshold, children, leaf value and training row count of every
node).  The ensemble is small by construction -- at most ``maxIter`` trees
of at most ``2^(depth+1)`` nodes -- so it is shipped to executors inside
the task closure, and rows are explained in Arrow batches.

The explainer is the path-dependent TreeSHAP algorithm of Lundberg, Erion and
Lee (2018, "Consistent individualized feature attribution for tree
ensembles", Algorithm 2), vectorised over the rows of a batch: the walk over
a tree's structure is shared by all rows, and each row only changes which
branch is "hot" (the one its features follow).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession


@dataclass
class Tree:
    """One regression tree; node 0 is the root, ``left == -1`` marks a leaf."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def depth(self) -> int:
        def d(n):
            return 0 if self.left[n] < 0 else 1 + max(d(self.left[n]), d(self.right[n]))
        return d(0)


@dataclass
class Ensemble:
    """Trees with weights; the margin is ``scale * sum(weight * tree(x))``."""

    trees: list[Tree]
    weights: np.ndarray
    scale: float = 1.0

    def truncated(self, k: int) -> "Ensemble":
        return Ensemble(self.trees[:k], self.weights[:k], self.scale)


def read_mllib_ensemble(spark: SparkSession, model_path: str, scale: float = 2.0) -> Ensemble:
    """Read the trees of a saved MLlib tree-ensemble model.

    ``scale`` = 2 turns MLlib's boosted-tree margin into class-1 log-odds
    (its probability is ``1 / (1 + exp(-2 * margin))``).
    """
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
    ).toPandas()
    meta = spark.read.parquet(f"{model_path}/treesMetadata").toPandas()
    weight_col = meta.columns[-1]
    id_col = meta.columns[0]
    weights = meta.sort_values(id_col)[weight_col].to_numpy(dtype=float)
    trees = []
    for tid in sorted(nodes["treeID"].unique()):
        t = nodes[nodes["treeID"] == tid]
        ids = t["id"].to_numpy()
        children = set(t["leftChild"]) | set(t["rightChild"])
        root = [i for i in ids if i not in children][0]
        order = [root] + [i for i in ids if i != root]
        pos = {nid: k for k, nid in enumerate(order)}
        by_id = t.set_index("id")
        n = len(order)
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        feature = np.zeros(n, dtype=np.int64)
        threshold = np.zeros(n)
        value = np.zeros(n)
        cover = np.zeros(n)
        for nid in order:
            k = pos[nid]
            r = by_id.loc[nid]
            value[k] = r["prediction"]
            cover[k] = r["rawCount"]
            if r["leftChild"] >= 0:
                left[k], right[k] = pos[r["leftChild"]], pos[r["rightChild"]]
                feature[k] = r["featureIndex"]
                threshold[k] = r["leftCategoriesOrThreshold"][0]
        trees.append(Tree(left, right, feature, threshold, value, cover))
    return Ensemble(trees, weights, scale)


def tree_predict(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Leaf value reached by each row (continuous splits: left when x <= t)."""
    idx = np.zeros(x.shape[0], dtype=np.int64)
    for _ in range(64):
        leaf = tree.left[idx] < 0
        if leaf.all():
            break
        f = tree.feature[idx]
        go_left = x[np.arange(x.shape[0]), f] <= tree.threshold[idx]
        nxt = np.where(go_left, tree.left[idx], tree.right[idx])
        idx = np.where(leaf, idx, nxt)
    return tree.value[idx]


def prefix_margins(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """Margins after 1, 2, ..., T trees: shape (rows, T)."""
    parts = np.stack([w * tree_predict(t, x) for t, w in zip(ens.trees, ens.weights)], axis=1)
    return ens.scale * np.cumsum(parts, axis=1)


def margin(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    out = np.zeros(x.shape[0])
    for t, w in zip(ens.trees, ens.weights):
        out += w * tree_predict(t, x)
    return ens.scale * out


def expected_value(ens: Ensemble) -> float:
    """Mean margin under the trees' own training cover (the SHAP base value)."""
    total = 0.0
    for t, w in zip(ens.trees, ens.weights):
        leaves = t.left < 0
        total += w * float(np.sum(t.value[leaves] * t.cover[leaves]) / t.cover[0])
    return ens.scale * total


def _extend(d, z, o, w, pz, po, pi, rows):
    d, z, o, w = list(d), list(z), list(o), [a.copy() for a in w]
    n = len(d)
    d.append(pi)
    z.append(pz)
    o.append(po)
    w.append(np.ones(rows) if n == 0 else np.zeros(rows))
    for i in range(n - 1, -1, -1):
        w[i + 1] = w[i + 1] + po * w[i] * (i + 1) / (n + 1)
        w[i] = pz * w[i] * (n - i) / (n + 1)
    return d, z, o, w


def _unwind(d, z, o, w, i):
    last = len(d) - 1
    oi, zi = o[i], z[i]
    nz = oi != 0
    safe_o = np.where(nz, oi, 1.0)
    nxt = w[last].copy()
    w = [a.copy() for a in w[:last]]
    for j in range(last - 1, -1, -1):
        t = w[j]
        wa = nxt * (last + 1) / ((j + 1) * safe_o)
        wb = t * (last + 1) / (zi * (last - j)) if zi != 0 else np.zeros_like(t)
        nxt = np.where(nz, t - wa * zi * (last - j) / (last + 1), nxt)
        w[j] = np.where(nz, wa, wb)
    d = d[:i] + d[i + 1:]
    z = z[:i] + z[i + 1:]
    o = o[:i] + o[i + 1:]
    return d, z, o, w


def _unwound_sum(z, o, w, i):
    last = len(z) - 1
    oi, zi = o[i], z[i]
    nz = oi != 0
    safe_o = np.where(nz, oi, 1.0)
    nxt = w[last]
    total = np.zeros_like(nxt)
    for j in range(last - 1, -1, -1):
        tmp = nxt * (last + 1) / ((j + 1) * safe_o)
        alt = (w[j] / zi) * (last + 1) / (last - j) if zi != 0 else np.zeros_like(tmp)
        total = total + np.where(nz, tmp, alt)
        nxt = np.where(nz, w[j] - tmp * zi * (last - j) / (last + 1), nxt)
    return total


def tree_shap(tree: Tree, x: np.ndarray, phi: np.ndarray, factor: float) -> None:
    """Add ``factor`` times the tree's SHAP values of every row to ``phi``."""
    rows = x.shape[0]

    def recurse(node, d, z, o, w, pz, po, pi):
        d, z, o, w = _extend(d, z, o, w, pz, po, pi, rows)
        if tree.left[node] < 0:
            v = tree.value[node] * factor
            for i in range(1, len(d)):
                phi[:, d[i]] += _unwound_sum(z, o, w, i) * (o[i] - z[i]) * v
            return
        f = int(tree.feature[node])
        go_left = (x[:, f] <= tree.threshold[node]).astype(float)
        iz, io = 1.0, np.ones(rows)
        k = next((i for i in range(1, len(d)) if d[i] == f), None)
        if k is not None:
            iz, io = z[k], o[k]
            d, z, o, w = _unwind(d, z, o, w, k)
        lc, rc = int(tree.left[node]), int(tree.right[node])
        cov = tree.cover[node]
        recurse(lc, d, z, o, w, iz * tree.cover[lc] / cov, io * go_left, f)
        recurse(rc, d, z, o, w, iz * tree.cover[rc] / cov, io * (1.0 - go_left), f)

    recurse(0, [], [], [], [], 1.0, np.ones(rows), -1)


def shap_values(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """Per-row, per-feature contributions to the margin (rows, features)."""
    phi = np.zeros(x.shape, dtype=float)
    for t, w in zip(ens.trees, ens.weights):
        tree_shap(t, x, phi, ens.scale * w)
    return phi
