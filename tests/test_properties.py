"""Native expressions against plain-Python versions on random inputs."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threatloom.functions.columns import char_entropy
from threatloom.operators import files as fo
from threatloom.operators.classifier import exact_auc
from threatloom.operators.common import rank_within_groups


def python_entropy(s):
    if not s:
        return 0.0
    n = len(s)
    return -sum(c / n * math.log2(c / n) for c in Counter(s).values())


def test_char_entropy_matches_python(spark):
    rng = random.Random(1)
    alphabet = "abcABC.-_0129üé\U0001F600é́ \n\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)] + [None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["e"] for r in df.select("i", char_entropy(F.col("s")).alias("e")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == pytest.approx(python_entropy(t), abs=1e-9), t


def test_byte_features_match_python(spark):
    rng = random.Random(2)
    blobs = [bytes(rng.choice([rng.randrange(256), rng.randrange(32, 127)]) for _ in range(rng.randint(0, 300)))
             for _ in range(60)]
    df = spark.createDataFrame([(f"p{i}", b) for i, b in enumerate(blobs)], "path string, content binary")
    feats = {r["sha256"]: r for r in fo.file_static_features(df).collect()}
    strings = {r["sha256"]: r for r in fo.string_statistics(df).collect()}
    import hashlib
    for b in blobs:
        h = hashlib.sha256(b).hexdigest()
        n = len(b)
        counts = Counter(b)
        hist = [counts.get(v, 0) / n if n else 0.0 for v in range(256)]
        assert feats[h]["histogram"] == pytest.approx(hist)
        assert feats[h]["entropy"] == pytest.approx(-sum(p * math.log2(p) for p in hist if p > 0), abs=1e-9)
        runs = [len(m) for m in re.findall(rb"[\x20-\x7e]{5,}", b)]
        assert strings[h]["num_strings"] == len(runs)
        assert strings[h]["avg_string_length"] == pytest.approx(sum(runs) / len(runs) if runs else 0.0)


def test_rank_within_groups_matches_a_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0, 1, 1, 1]), rng.randrange(1000), f"id{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "g int, h int, k string").repartition(7)
    got = {(r["g"], r["k"]): r["group_rank"] for r in rank_within_groups(df, "g", ["h", "k"], partitions=5).collect()}
    for g in (0, 1):
        ordered = sorted((h, k) for gg, h, k in rows if gg == g)
        for pos, (h, k) in enumerate(ordered, start=1):
            assert got[(g, k)] == pos


def test_auc_of_many_groups_matches_pair_counts(spark):
    rng = random.Random(6)
    rows = [(g, rng.randint(0, 1) if g else 1, rng.randint(0, 30) / 4) for g in range(6) for _ in range(150)]
    got = {r["g"]: r for r in exact_auc(spark.createDataFrame(rows, "g int, label int, score double"), ["g"]).collect()}
    for g in range(6):
        good, bad = ([s for k, y, s in rows if k == g and y == label] for label in (1, 0))
        wins = sum((a > b) + (a == b) / 2 for a in good for b in bad)
        assert (got[g]["positives"], got[g]["negatives"]) == (len(good), len(bad))
        assert got[g]["auc"] == (pytest.approx(wins / len(good) / len(bad)) if bad else None)
