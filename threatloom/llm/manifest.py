"""Merkle manifest of a dataset: one digest that vouches for every row, with proofs.

Rows are the leaves of one tree per group (a source, say), in the order of their keys;
the group digests are the leaves of a last tree, whose root stands for the dataset.
Each run of FAN nodes is hashed to one node of the next level.

A level is kept as one string of hexadecimal digests per aligned block of BLOCK nodes.
Fixed-width substrings of it are hashed to the next level, and what stands to the left
and right of a node in its run are its siblings.  The blocks' own digests are the nodes
of the next, 256 times smaller step, until one is left, so no task holds more than a
block however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatloom.llm.common import let, saved

#: Nodes hashed to one node of the next level, and nodes that a task handles at once: two levels.
FAN = 16
BLOCK = FAN * FAN

#: Characters of a SHA-256 digest in hexadecimal, and of a run of digests.
DIGEST = 64
RUN = FAN * DIGEST


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """Add to (tree, key, digest, ...) the ``place`` of each node in its tree and the tree's ``total``.

    Range partitioning splits large trees; only counts per tree and partition are summed.
    """
    order = [F.col("tree"), F.col("key").asc_nulls_first(), F.col("digest")]
    rows = saved(nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_row", F.monotonically_increasing_id()), "manifest-nodes")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    starts = parts.select("tree", "_part", "_first", F.sum("_rows").over(tree).alias("total"),
                          (F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows")).alias("_start"))
    return (rows.join(starts, ["tree", "_part"])
            .withColumn("place", F.col("_start") + F.col("_row") - F.col("_first"))
            .drop("_part", "_row", "_first", "_rows", "_start"))


def _run_digests(level: Column) -> Column:
    """The next level of a level string: the digest of each run of FAN digests."""
    runs = F.ceil(F.length(level) / RUN).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), runs - 1), lambda r: F.sha2(
        F.substring(level, r * RUN + 1, F.lit(RUN)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of the trees' nodes: members, level strings and the digest (``top``) of each block."""
    members = F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "total")])))
    blocks = (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.first("total").alias("total"), members.alias("members")))
    low = F.array_join(F.transform("members", lambda m: m["digest"]), "")
    levels = let(low, lambda a: let(F.when(F.col("total") > 1, _run_digests(a)), lambda b: F.struct(
        a.alias("low"), b.alias("high"),
        F.when(F.col("total") > FAN, F.sha2(b, 256)).otherwise(F.coalesce(b, a)).alias("top"))))
    return blocks.withColumn("_levels", levels).select("tree", "block", "total", "members", "_levels.*")


def _steps(placed: DataFrame) -> list[DataFrame]:
    """Blocks of the leaves, blocks of these blocks' digests and so on, up to one block per tree."""
    steps = [saved(_blocks(placed), "manifest-blocks")]
    most = steps[0].agg(F.max("total")).first()[0] or 0
    while most > BLOCK:
        nodes = steps[-1].select("tree", F.col("block").alias("place"), F.col("top").alias("digest"),
                                 F.ceil(F.col("total") / BLOCK).alias("total"))
        steps.append(saved(_blocks(nodes), "manifest-blocks"))
        most = -(-most // BLOCK)
    return steps


def _members(blocks: DataFrame) -> DataFrame:
    """The nodes of blocks that carry the ``path`` above them, each with its own path.

    A path lists, level by level, the digests before and after the node in its run.
    """
    each = blocks.select("*", F.posexplode("members").alias("_at", "_node")).drop("members")
    at, run = F.col("_at"), F.floor(F.col("_at") / FAN).cast("int")

    def sides(level: Column, place: Column) -> Column:
        return F.struct(F.substring(level, F.lit(1), place * DIGEST).alias("before"),
                        F.substring(level, place * DIGEST + DIGEST + 1, F.lit(RUN)).alias("after"))

    low = sides(F.substring("low", run * RUN + 1, F.lit(RUN)), at % FAN)
    path = F.when(F.col("total") > FAN, F.concat(F.array(low, sides(F.col("high"), run)), "path")).when(
        F.col("total") > 1, F.concat(F.array(low), "path")).otherwise(F.col("path"))
    kept = [c for c in blocks.columns if c in ("subroot", "root")]
    return each.select("tree", "_node.*", path.alias("path"), *kept)


def _opened(steps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of trees with their paths; ``tops`` has the path above each tree's root."""
    above = steps[-1].join(tops, "tree")
    for step in reversed(steps[:-1]):
        nodes = _members(above).select("tree", F.col("place").alias("block"), "path", *tops.columns[2:])
        above = step.join(nodes, ["tree", "block"])
    return _members(above)


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Check rows against the manifest of the dataset that they belong to.

    ``leaves`` has (group, key, leaf, current): the digest of each row when the manifest
    is made, and that of the row as it is now, or NULL for the same.  Returns (key,
    leaf, subroot, root, proof_sha256, folded_root, verified) per row.  ``proof_sha256``
    is the digest of all siblings on the way up; ``folded_root`` is the root that
    ``current`` and these siblings lead to, which is ``root`` only for unchanged rows.

    Groups ascend bytewise and NULL comes first, as do NULL keys.  Rows of equal keys
    ascend by digest and are leaves of their own.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    groups = _steps(_placed(leaves.select(tree.alias("tree"), "key", F.col("leaf").alias("digest"), "current")))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"))
    dataset = _steps(_placed(subroots))
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    root = dataset[-1].select("tree", no_path.alias("path"), F.col("top").alias("root"))
    tops = saved(_opened(dataset, root).select(F.col("key").alias("tree"), "path", F.col("digest").alias("subroot"), "root"),
                 "manifest-groups")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate("path", F.coalesce("current", "digest"), lambda node, s: F.sha2(
        F.concat(s["before"], node, s["after"]), 256))
    return _opened(groups, tops).select(
        "key", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
