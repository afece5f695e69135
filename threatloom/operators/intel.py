"""Threat-intel feeds merged into one reputation row per file hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatloom.functions.columns import date_or_instant, normalize_hash


def network_hashes(files_log: DataFrame) -> DataFrame:
    """Distinct non-NULL hashes seen in file transfers."""
    return files_log.where(F.col("sha256").isNotNull()).select("sha256").distinct()


def intel_enrich(files_log: DataFrame, intel: DataFrame) -> DataFrame:
    """One reputation row per hash seen on the network.

    Feed entries are matched on the trimmed, lower-cased hash and counted
    once however often a feed repeats them.  A hash no feed knows gets
    zero entries, a NULL verdict, ``intel_flag`` false and empty lists.
    """
    entries = (intel.distinct().withColumn("key", normalize_hash(F.col("sha256")))
               .where(F.col("key").isNotNull()))
    clean_tags = F.filter(F.transform(F.coalesce(F.col("tags"), F.array().cast("array<string>")),
                                      lambda t: F.lower(F.trim(t))),
                          lambda t: t.isNotNull() & (F.length(t) > 0))
    per_hash = (entries.withColumn("clean_tags", clean_tags)
                .groupBy(F.col("key").alias("sha256")).agg(
                    F.count(F.lit(1)).alias("entries"),
                    F.bool_or("known_malicious").alias("known_malicious"),
                    F.sort_array(F.collect_set("feed")).alias("sources"),
                    # sets of tag lists de-duplicate map-side, so a hash reported by
                    # millions of entries carries only its distinct tag lists
                    F.sort_array(F.array_distinct(F.flatten(F.collect_set("clean_tags")))).alias("tags"),
                    F.min(date_or_instant(F.col("first_seen"))).alias("first_seen")))
    empty = F.array().cast("array<string>")
    return (network_hashes(files_log).join(per_hash, "sha256", "left")
            .select("sha256", F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
                    "known_malicious", F.coalesce(F.col("known_malicious"), F.lit(False)).alias("intel_flag"),
                    F.coalesce(F.col("sources"), empty).alias("sources"),
                    F.coalesce(F.col("tags"), empty).alias("tags"), "first_seen"))
