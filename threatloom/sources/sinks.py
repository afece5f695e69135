"""Writers for published tables.

Parquet has no in-place update, so tables that are replaced or merged are
kept as **versioned snapshots**: each write goes to a new folder
``v-<number>-<id>`` under the table path, and readers take the newest
version that finished (has ``_SUCCESS``).  A snapshot being read is never
overwritten, a failed write leaves the previous version current, and old
versions remain for audit.  This assumes one writer per table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "v-"


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, **options) -> None:
    """Append rows to a table (history tables keep every run)."""
    w = df.write.mode("append").format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def export_json(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Publish JSON lines as the new current export under ``path``.

    The export is a new version folder; readers take the newest finished
    one (:func:`latest_version`), so a new export replaces the previous
    one without deleting it.
    """
    out = df.repartition(partitions) if partitions else df
    version = _next_version(df.sparkSession, path, uuid.uuid4().hex[:8])
    out.write.mode("errorifexists").json(version)
    return version


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _next_version(spark: SparkSession, path: str, name: str) -> str:
    """Folder of the next version: numbered on from the last one, finished or not, whatever the clock says."""
    fs, p, _ = _fs(spark, path)
    taken = [st.getPath().getName().split("-") for st in (fs.listStatus(p) if fs.exists(p) else [])]
    last = max((int(t[1]) for t in taken if t[0] == "v" and len(t) > 2), default=0)
    return f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{last + 1:015d}-{name}"


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """Finished snapshot versions under ``path``, oldest first."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, path: str) -> str | None:
    versions = list_versions(spark, path)
    return versions[-1] if versions else None


def read_versions(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All finished versions under ``path`` together (append-style outputs), or None."""
    versions = list_versions(spark, path)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*versions)


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest finished snapshot of a versioned table, or None."""
    v = latest_version(spark, path)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(v)


def write_snapshot(df: DataFrame, path: str, tag: str | None = None) -> str:
    """Write ``df`` as a new snapshot version and return its folder.

    ``tag`` names the writer's unit of work (a micro-batch, say); see
    :func:`tagged_version`.
    """
    version = _next_version(df.sparkSession, path, tag or uuid.uuid4().hex[:8])
    df.write.mode("errorifexists").parquet(version)
    return version


def tagged_version(spark: SparkSession, path: str, tag: str) -> str | None:
    """The finished version written under ``tag``, if any (makes replays no-ops)."""
    for v in list_versions(spark, path):
        if v.endswith(f"-{tag}"):
            return v
    return None


def replace_unless_empty(df: DataFrame, path: str) -> str | None:
    """Publish ``df`` as the table's new snapshot; an empty ``df`` changes nothing."""
    if df.isEmpty():
        return None
    return write_snapshot(df, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))
