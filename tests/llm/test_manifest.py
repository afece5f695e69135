"""The manifest against trees built one node at a time."""

import hashlib

import pytest
from pyspark.sql import functions as F

from threatloom.llm.manifest import row_digest, with_proofs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a tree and, per leaf, the digests before and after it at each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            start = i // 16 * 16
            paths[k].append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 16])))
            at[k] = i // 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_proofs(rows):
    groups = {}
    for group, key, leaf, current in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf, current))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([r[2] for r in sorted(groups[g], key=lambda r: r[:3])]) for g in order]
    root, above = plain_tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(order, trees, above, strict=True):
        for (named, key, leaf, current), path in zip(sorted(groups[group], key=lambda r: r[:3]), paths, strict=True):
            node = current or leaf
            for before, after in path + top:
                node = sha(before + node + after)
            proof = sha("".join(b + a for b, a in path + top))
            out.append((key if named else None, leaf, subroot, root, proof, node, node == root))
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, "b": 17, None: 2}, {"a": 256, "": 257, "é": 1}, {None: 4_400, "x": 15},
    {f"host-{i}": 1 + i % 3 for i in range(300)}], ids=str)
def test_proofs_match_plain_trees(spark, sizes):
    rows = [(g, None if i == 3 else i // 2 if i < 8 else i, sha(f"{g} {i // 2 * 2 if i < 4 else i}"),
             sha("changed") if i % 7 == 5 else None) for g, n in sizes.items() for i in range(n)]
    got = with_proofs(spark.createDataFrame(rows, "group string, key long, leaf string, current string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_proofs(rows)))
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(5, None, "-", "é")], "a long, b string, c string, d string")
    assert row.select(row_digest(*map(F.col, "abcd"))).first()[0] == sha("1:5-1:-2:é")


def test_empty_manifest(spark):
    none = spark.createDataFrame([], "group string, key long, leaf string, current string")
    assert with_proofs(none).collect() == []
