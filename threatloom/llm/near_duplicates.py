"""Near-duplicate documents by HyperMinHash.

A text's set of word shingles is sketched in 128 registers.  Each register keeps
the least value of one hash function as its count of leading zeros and ten bits
of mantissa.  Four registers packed into one number form a band; texts that share
a band are candidates.  The share of equal registers, corrected for chance
collisions, estimates the similarity of a pair, and what passes is confirmed on
the full sets.

Equal sets are one node from the start, so copies cost nothing.  In each band's
group, all members are compared with the one that most others resemble.  Members
that it does not match are compared with the rest of the group in blocks, so no
link that the bands show is lost and no task holds a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatloom.llm.common import connected_components, saved, table, word_digests

REGISTERS, BAND = 128, 4

#: Two registers of unrelated texts agree about this often.
CHANCE = 2.0 ** -10

#: Pairs whose estimate lies this far below the wanted similarity are not looked at:
#: five standard errors of an estimate from 128 registers.
SLACK = 0.18

#: Shingles in one block when the members of a group are compared with each other.
BLOCK_SHINGLES = 1_000_000

_ODD = (np.random.default_rng(7).integers(0, 2**63, REGISTERS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(word_list: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct digests of all runs of ``size`` words; a shorter text is one run."""
    w = word_list.astype(np.uint64, copy=False)
    size = min(size, len(w))
    if not size:
        return w
    n = len(w) - size + 1
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = _mixed(runs * np.uint64(3) + w[i:i + n] + np.uint64(i + 1))
    return np.unique(runs)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch: per hash function, leading zeros and mantissa of the least value."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 256):
        np.minimum(least, (shingles[i:i + 256, None] * _ODD).min(axis=0), out=least)
    # a float holds just that: its exponent is the position of the first one bit
    return ((least.astype(np.float64).view(np.uint64) >> np.uint64(42)) - np.uint64(1023 << 10)).astype(np.uint16)


def bands(sketch: np.ndarray) -> np.ndarray:
    packed = np.ascontiguousarray(sketch).view(np.uint64)
    return _mixed(packed + np.arange(1, len(packed) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _over_sets(size: int, row: Callable[[np.ndarray], dict], schema: pa.Schema) -> Callable:
    """A mapInArrow function that replaces column ``words`` by what ``row`` makes of its shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            values, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(
                np.r_[0, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
            rows = [row(shingle_set(values[a:b], size)) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            made = {k: [r[k] for r in rows] for k in (rows[0] if rows else {})}
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[f.name], f.type) if f.name in made else batch.column(f.name) for f in schema], schema=schema)
    return run


def _sketch_row(s: np.ndarray) -> dict:
    if not len(s):
        return {"set_id": None, "n_shingles": 0, "bands": None}
    return {"set_id": hashlib.blake2b(s.tobytes(), digest_size=16).digest(), "n_shingles": len(s),
            "bands": bands(registers(s))}


def _full_row(s: np.ndarray) -> dict:
    return {"shingles": s.view(np.int64), "sketch": registers(s).astype(np.int32)}


def _links_in_block(similarity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between the asking members of a block and all others, one for each part they join."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asking = rows[rows["asks"]].drop_duplicates("set_id")
        others = rows[~rows["asks"]].drop_duplicates("set_id")
        sets = list(others["shingles"])
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        everything = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        order = np.argsort(everything, kind="stable")
        everything, owner = everything[order], owner[order]
        ids, linked, out = list(others["set_id"]), others["linked"].to_numpy(bool), []
        for me, mine in zip(asking["set_id"], asking["shingles"], strict=True):
            lo, hi = np.searchsorted(everything, mine, "left"), np.searchsorted(everything, mine, "right")
            hits = np.concatenate([owner[a:b] for a, b in zip(lo, hi, strict=True) if b > a] or [np.zeros(0, int)])
            both = np.bincount(hits, minlength=len(sets))
            near = np.flatnonzero(100 * both >= similarity * (sizes + len(mine) - both))
            # members linked to the group's centre are one part already: one link to them will do
            first = near[linked[near]][:1]
            out += [(me, ids[j]) for j in (*first, *near[~linked[near]]) if ids[j] != me and (linked[j] or ids[j] < me)]
        return pd.DataFrame(out, columns=["a", "b"])
    return run


def similar_links(docs: DataFrame, sketched: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links (a, b) between distinct sets of at least ``similarity`` percent.

    ``docs`` has the columns _id, _text; ``sketched`` the sketches of its rows.
    """
    rows = sketched.filter("set_id IS NOT NULL").select("set_id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("set_id").alias("lo"), F.max("set_id").alias("hi"))
    members = saved(rows.join(shared.filter("lo <> hi").select("band", "size"), "band").distinct(), "band-members")
    # who shares bands with most others stands in the middle of its group
    central = members.groupBy("set_id").agg(F.sum("size").alias("weight"))
    centres = members.join(central, "set_id").groupBy("band").agg(
        F.max(F.struct("weight", "set_id"))["set_id"].alias("centre"))
    pairs = saved(members.join(centres, "band").filter("set_id <> centre").select("centre", "set_id").distinct(), "star-pairs")

    involved = pairs.select("set_id").union(pairs.select("centre")).distinct()
    one_text = sketched.join(involved, "set_id").groupBy("set_id").agg(F.min(F.struct("_id", "_key")).alias("r"))
    texts = (docs.withColumn("_key", F.xxhash64("_text"))
             .join(one_text.select("set_id", F.col("r._id").alias("_rid"), F.col("r._key").alias("_key")), "_key")
             .filter(F.col("_id").eqNullSafe(F.col("_rid"))).dropDuplicates(["set_id"])
             .select("set_id", word_digests(F.col("_text")).alias("words")))
    schema = pa.schema([("set_id", pa.binary()), ("shingles", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int32()))])
    sets = saved(texts.mapInArrow(_over_sets(size, _full_row, schema),
                                  "set_id binary, shingles array<long>, sketch array<int>"), "full-sets")

    mine, other = sets, sets.select(F.col("set_id").alias("centre"), F.col("shingles").alias("_s"), F.col("sketch").alias("_k"))
    equal = F.aggregate(F.zip_with("sketch", "_k", lambda x, y: (x == y).cast("int")), F.lit(0), lambda a, x: a + x)
    estimate = (equal / REGISTERS - CHANCE) / (1 - CHANCE)
    both = F.size(F.array_intersect("shingles", "_s"))
    confirmed = both * 100 >= (F.size("shingles") + F.size("_s") - both) * similarity
    tested = saved(pairs.join(mine, "set_id").join(other, "centre").select(
        "centre", "set_id", F.size("shingles").alias("n"),
        F.when(estimate >= similarity / 100 - SLACK, confirmed).otherwise(False).alias("linked")), "tested-pairs")
    star = tested.filter("linked").select(F.col("set_id").alias("a"), F.col("centre").alias("b"))

    # members that their centre does not match, against the rest of their group
    groups = tested.groupBy("centre").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("members"),
                                          F.sum(F.col("linked").cast("int")).alias("ok"))
    open_groups = groups.filter("members > 1 AND ok < members").select(
        "centre", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    left = tested.join(open_groups, "centre").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asked = left.select("centre", "set_id", "linked", F.lit(False).alias("asks"), F.col("own").alias("block"), every.alias("turn"))
    asking = left.filter("NOT linked").select(
        "centre", "set_id", "linked", F.lit(True).alias("asks"), every.alias("block"), F.col("own").alias("turn"))
    rest = (asked.union(asking).join(sets.select("set_id", "shingles"), "set_id").groupBy("centre", "block", "turn")
            .applyInPandas(_links_in_block(similarity), "a binary, b binary"))
    return star.union(rest)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           size: int = 5, similarity: int = 80) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept, text_key, class_key) per input row.

    Documents whose sets of ``size``-word shingles are at least ``similarity``
    percent alike are linked; ``component_id`` is the least doc_id that links
    reach.  Shorter texts are one shingle; texts without words, NULL included,
    are linked with nothing.  Repeated rows share a class, and only the first of
    them is ``kept`` when their ids differ.  An empty table gives no rows.
    """
    own = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    schema = pa.schema([("_id", pa.int64()), ("_key", pa.int64()), ("set_id", pa.binary()),
                        ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64()))])
    sketched = saved(own.select(F.col("_id").cast("long").alias("_id"), F.xxhash64("_text").alias("_key"),
                                word_digests(F.col("_text")).alias("words"))
                     .mapInArrow(_over_sets(size, _sketch_row, schema),
                                 "_id long, _key long, set_id binary, n_shingles long, bands array<long>"), "sketches")
    roots = connected_components(similar_links(own, sketched, size, similarity))
    sets = sketched.groupBy("set_id").agg(F.min("_id").alias("least")).filter("set_id IS NOT NULL")
    placed = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    classes = saved(placed.join(placed.groupBy("root").agg(F.min("least").alias("component_id")), "root")
                    .select("set_id", "component_id", F.col("root").alias("class_key")), "classes")
    found = sketched.drop("bands").join(classes, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("_id")).otherwise(F.col("component_id"))
    return found.select(F.col("_id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                        F.col("_id").eqNullSafe(component).alias("kept"), F.col("_key").alias("text_key"), "class_key")


def one_of_each(docs: DataFrame, size: int = 5, similarity: int = 80) -> DataFrame:
    """The first document of each near-duplicate class, with its columns unchanged.

    Documents without words are in no class; of those, and of repeated rows, one
    of each id and text stays.
    """
    row = F.xxhash64("doc_id", "text_key")
    classes = near_duplicate_classes(docs, size=size, similarity=similarity)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "text_key"))
    kept = (classes.groupBy(F.coalesce("class_key", row.cast("string").cast("binary"))).agg(first.alias("r"))
            .select(F.xxhash64("r.doc_id", "r.text_key").alias("_key")).distinct())
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
                      F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("_key"))
    return own.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("_doc.*")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of all documents on two-word shingles."""
    return near_duplicate_classes(table(spark, tables, "documents"), size=2).drop("text_key", "class_key")
