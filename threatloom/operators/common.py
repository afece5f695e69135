"""Small helpers shared by operators: scalars, steps of iterations and ranks within groups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatloom.session import ensure_checkpoint_dir


def stored_step(df: DataFrame, name: str) -> DataFrame:
    """Write one step of an iteration as Parquet in the shared checkpoint folder and read it back.

    Unlike ``checkpoint()``, the next step is planned by the real size of the rows.  A
    checkpoint keeps the estimate of the plan behind it, which joins multiply round by
    round until planning itself runs out of memory.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_row(df: DataFrame):
    """The single row of a one-row aggregate (a bounded driver read)."""
    rows = df.take(1)
    return rows[0] if rows else None


def rank_within_groups(df: DataFrame, group: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``group_rank``: 1-based position of each row within its group by ``order``.

    A window partitioned by the group would sort a whole group in one task;
    a large group (a class label, say) could hold most rows.  Instead rows
    are range-partitioned on (group, order), ranked within each partition,
    and shifted by the counts of the same group in earlier partitions --
    one small table of (partition, group) counts read on the driver.
    ``order`` must make rows unique within a group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    ranged = (df.repartitionByRange(n, group, *order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    counts = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], {}
    for r in sorted(counts, key=lambda r: r["_pid"]):
        g = r[group]
        offsets.append((int(r["_pid"]), g, int(running.get(g, 0))))
        running[g] = running.get(g, 0) + int(r["_n"])
    schema = f"_pid int, {group} {dict(df.dtypes)[group]}, _offset long"
    off = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy("_pid", group).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(w))
    return (local.join(F.broadcast(off), ["_pid", group], "left")
            .withColumn("group_rank", F.col("_local") + F.col("_offset"))
            .drop("_pid", "_local", "_offset"))
