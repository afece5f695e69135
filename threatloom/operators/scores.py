"""Reductions of the append-only score tables to their current state.

Both histories are reduced with partial aggregates (``max`` over a struct
ordered by time, then value), so a host or hash with many writes collapses on
each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatloom.functions.columns import anomaly_severity, normalize_hash
from threatloom.operators.common import stored_step
from threatloom.sources import schemas
from threatloom.sources.buckets import BucketTable

#: File-score fields merged field by field: the newest non-NULL value wins.
SCORE_FIELDS = ("malware_prob", "shap_explanations", "model_version")


def latest_host_scores(history: DataFrame) -> DataFrame:
    """One row per ip from its latest history row.

    Latest = greatest timestamp; among those the greatest score, NaN above
    every number and NULL below (Spark's own ordering of doubles and
    NULLs inside a struct).  ``runs`` counts distinct run times.
    """
    latest = F.max(F.struct(F.col("timestamp"), F.col("anomaly_score"), F.col("features")))
    agg = history.groupBy("ip").agg(latest.alias("l"), F.count_distinct("timestamp").alias("runs"))
    feats = [F.col(f"l.features.{f.name}").alias(f.name) for f in schemas.ANOMALY_FEATURES.fields]
    return agg.select(
        "ip", F.col("l.anomaly_score").alias("anomaly_score"),
        anomaly_severity(F.col("l.anomaly_score")).alias("severity"),
        F.col("l.timestamp").alias("timestamp"), *feats, "runs")


def _newest_non_null(field: str) -> Column:
    # newest write that sets the field; equal times go to the greater value
    return F.max(F.when(F.col(field).isNotNull(), F.struct(F.col("timestamp"), F.col(field))))


def score_snapshot(writes: DataFrame, key: Column | None = None) -> DataFrame:
    """Apply score writes in time order to an empty table.

    One row per key (``sha256`` as written unless ``key`` is given): each
    field from the newest write that set it, the latest write time, the
    number of writes, and the time each field was set (``field_times``,
    used to merge later batches exactly).
    """
    k = key if key is not None else F.col("sha256")
    agg = writes.withColumn("sha256", k).groupBy("sha256").agg(
        *[_newest_non_null(f).alias(f"n_{f}") for f in SCORE_FIELDS],
        F.max("timestamp").alias("timestamp"),
        F.count(F.lit(1)).alias("writes"))
    return agg.select(
        "sha256", *[F.col(f"n_{f}.{f}").alias(f) for f in SCORE_FIELDS], "timestamp", "writes",
        F.struct(*[F.col(f"n_{f}.timestamp").alias(f) for f in SCORE_FIELDS]).alias("field_times"))


def merge_snapshot(old: DataFrame | None, writes: DataFrame) -> DataFrame:
    """Merge a batch of writes into an existing snapshot, field by field.

    The old snapshot takes part as one write per field, stamped with the
    time that field was set, so a late write never overrides a newer value.
    """
    batch = score_snapshot(writes)
    return batch if old is None else merged_snapshots(batch.unionByName(old))


def merged_snapshots(rows: DataFrame) -> DataFrame:
    """One snapshot from the rows of several, each of different writes."""
    agg = rows.groupBy("sha256").agg(
        *[F.max(F.when(F.col(f).isNotNull(), F.struct(F.col(f"field_times.{f}").alias("t"), F.col(f))))
          .alias(f"n_{f}") for f in SCORE_FIELDS],
        F.max("timestamp").alias("timestamp"),
        F.sum("writes").cast("long").alias("writes"))
    return agg.select(
        "sha256", *[F.col(f"n_{f}.{f}").alias(f) for f in SCORE_FIELDS], "timestamp", "writes",
        F.struct(*[F.col(f"n_{f}.t").alias(f) for f in SCORE_FIELDS]).alias("field_times"))


def public_snapshot(snapshot: DataFrame) -> DataFrame:
    """The published columns of the file-score table."""
    return snapshot.select("sha256", *SCORE_FIELDS, "timestamp", "writes")


def latest_probabilities(writes: DataFrame, normalize: bool = False) -> DataFrame:
    """Per hash, the malware_prob of its newest write that set one."""
    k = normalize_hash(F.col("sha256")) if normalize else F.col("sha256")
    return (writes.where(F.col("malware_prob").isNotNull()).withColumn("sha256", k)
            .groupBy("sha256").agg(_newest_non_null("malware_prob").alias("n"))
            .select("sha256", F.col("n.malware_prob").alias("malware_prob")))


#: The stored score table: merged scores, and how often each different write was applied.
STORED_SCORES = T.StructType([
    *[f for f in schemas.SCORE_WRITES.fields if f.name != "timestamp"], T.StructField("timestamp", T.DoubleType()),
    T.StructField("field_times", T.StructType([T.StructField(f, T.DoubleType()) for f in SCORE_FIELDS]))])
APPLIED_WRITES = "sha256 string, write string, times long"


def _numbered(writes: DataFrame) -> DataFrame:
    """Each different write, told by a digest of all its fields, and how often it occurs."""
    fields = F.struct(*SCORE_FIELDS, "timestamp")
    return writes.groupBy("sha256", F.md5(F.to_json(fields)).alias("write")).agg(F.count(F.lit(1)).alias("times"))


def upsert_scores(spark: SparkSession, writes: DataFrame, table: str, whole_rows: bool = False) -> bool:
    """Merge score writes into the stored score table by sha256; returns whether it changed.

    A write log is merged field by field: the newest value wins, and equal times go to
    the greater value.  Applying a log again, also once it has grown, counts each of its
    writes once; a write is known by all its fields, its time included.

    With ``whole_rows`` the writes are the rows of one scoring run, one per hash: each
    replaces the stored row altogether, unless that is of a later time.

    Only the buckets of hashes that change are written anew.
    """
    stored = BucketTable(spark, table)
    writes = stored_step(writes.select(*schemas.SCORE_WRITES.names), "score-writes")
    near = [r[0] for r in writes.select(stored.bucket("sha256")).distinct().collect()]
    old, applied = stored.read("scores", STORED_SCORES, near), stored.read("writes", APPLIED_WRITES, near)
    if whole_rows:
        known = old.select("sha256", F.struct(*SCORE_FIELDS, "timestamp").alias("known"))
        same = F.struct(*SCORE_FIELDS, "timestamp").eqNullSafe(F.col("known"))
        fresh = writes.join(known, "sha256", "left").where(
            F.col("known").isNull() | (~same & (F.col("timestamp") >= F.col("known.timestamp")))).drop("known")
    else:
        seen = applied.withColumnRenamed("times", "before")
        fresh = _numbered(writes).join(seen, ["sha256", "write"], "left").where(F.col("times") > F.coalesce("before", F.lit(0)))
    fresh = stored_step(fresh, "new-writes")
    touched = [r[0] for r in fresh.select(stored.bucket("sha256")).distinct().collect()]
    if not touched:
        return False
    old, applied = stored.read("scores", STORED_SCORES, touched), stored.read("writes", APPLIED_WRITES, touched)
    new = score_snapshot(fresh if whole_rows else writes.join(fresh, "sha256", "left_semi"))
    rows = old.withColumn("writes", F.lit(0).cast("long"))
    if whole_rows:
        merged = rows.join(fresh, "sha256", "left_anti").unionByName(new)
        counts = applied.union(_numbered(fresh)).groupBy("sha256", "write").agg(F.sum("times").alias("times"))
    else:
        merged = merged_snapshots(rows.unionByName(new))
        counts = applied.union(fresh.select(*applied.columns)).groupBy("sha256", "write").agg(F.max("times").alias("times"))
    stored.replace({"scores": merged.select(*STORED_SCORES.names), "writes": counts}, "sha256", touched)
    return True


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """The stored score table with the number of ``writes`` of each hash; empty before the first upsert."""
    stored = BucketTable(spark, table)
    counts = stored.read("writes", APPLIED_WRITES).groupBy("sha256").agg(F.sum("times").alias("writes"))
    return public_snapshot(stored.read("scores", STORED_SCORES).join(counts, "sha256"))
