"""Placement of rows on shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards.  A row descends it by weighted hash
draws: at each level every child draws a number from the row's key and its own
name, scaled by the weight below it, and the smallest draw wins.  A child's draw
depends on nothing but the key, its name and its weight, so when weights change,
rows move only into or out of the subtrees whose weights changed.  A new shard
that opens a branch of its own takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatloom.llm.common import saved, table

#: Region name -> rack name -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]

#: Sub-groups that number the rows of one shard in parallel.
SLOT_GROUPS = 512


def even_tree(shards: int, racks: int = 3, regions: int = 2) -> Tree:
    """A tree of equal shards dealt over racks and regions in turn."""
    tree: Tree = {}
    for s in range(shards):
        region, rack = s % regions, s // regions % racks
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[s] = 1.0
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard on a branch of its own."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw of rate ``weight``, fixed by the key and the child's name."""
    part = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(part) / weight


def _winner(key: Column, weights: dict[str, float]) -> Column:
    """Name of the child with the smallest draw; equal draws go to the first name."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = [F.struct(_draw(key, n, w).alias("draw"), F.lit(n).alias("name")) for n, w in weights.items() if w > 0]
    return F.array_min(F.array(*draws))["name"]


def with_placement(rows: DataFrame, key: Column, tree: Tree, into: str) -> DataFrame:
    """Add the shard number of each row's key as the int column ``into``."""
    def weigh(node: dict) -> float:
        return sum(weigh(n) if isinstance(n, dict) else n for n in node.values())

    region, rack = F.col("_region"), F.col("_rack")
    racks, shards = F.lit(None), F.lit(None)
    for r, below in tree.items():
        racks = F.when(region == r, _winner(key, {f"{r}/{k}": weigh(v) for k, v in below.items()})).otherwise(racks)
        for k, leaves in below.items():
            shards = F.when(rack == f"{r}/{k}", _winner(key, {f"{s}": w for s, w in leaves.items()})).otherwise(shards)
    return (rows.withColumn("_region", _winner(key, {r: weigh(v) for r, v in tree.items()}))
            .withColumn("_rack", racks).withColumn(into, shards.cast("int")).drop("_region", "_rack"))


def with_slots(rows: DataFrame, shard: str, order: list[str], into: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard may hold more rows than one task can sort, so rows are numbered in
    SLOT_GROUPS sub-groups by hash, each starting where the one before ends.
    """
    part = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(SLOT_GROUPS)).cast("int"))
    sizes = part.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(shard).orderBy("_part")) - F.col("_rows")
    starts = sizes.select(shard, "_part", before.alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order))
    return (part.withColumn("_place", place).join(starts, [shard, "_part"])
            .withColumn(into, (F.col("_start") + F.col("_place") - 1).cast("long"))
            .drop("_part", "_rows", "_place", "_start"))


def assign_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, size, text_crc32, shard, grown_shard, slot) per input row.

    ``size`` is the UTF-8 length of the text plus 8 bytes for the id.  NULL ids
    share one key, NULL text counts as empty, repeated rows get slots of their
    own, and an empty table gives no rows.  ``grown_shard`` is the placement
    once the tree has one more shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    new = 1 + max(s for racks in tree.values() for leaves in racks.values() for s in leaves)
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text).cast("long") + 8).alias("size"),
                       F.crc32(text).cast("long").alias("text_crc32"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    placed = with_placement(with_placement(rows, key, tree, "shard"), key, with_shard(tree, new), "grown_shard")
    return with_slots(saved(placed, "placements"), "shard", ["doc_id", "text_crc32", "size"])


def write_shards(docs: DataFrame, tree: Tree, path: str, id_col: str = "doc_id", files: int = 8) -> None:
    """Write ``docs`` as Parquet under ``path``, one folder per shard of up to ``files`` files."""
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    (with_placement(docs, key, tree, "shard").withColumn("_file", F.pmod(F.xxhash64(key), F.lit(files)))
     .repartition("shard", "_file").drop("_file").write.partitionBy("shard").parquet(path))


def shard_placements(spark: SparkSession, tables: str) -> DataFrame:
    """All documents on 24 shards by their ids, and where they go with a 25th."""
    return assign_shards(table(spark, tables, "documents"), even_tree(24)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
