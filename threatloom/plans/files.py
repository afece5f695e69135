"""Jobs over carved files, file transfers and threat intel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatloom.operators import files as fo
from threatloom.operators import intel as it
from threatloom.operators.common import stored_step
from threatloom.session import warehouse_dir
from threatloom.sources import schemas, sinks
from threatloom.sources.logs import read_log_tables, read_table


def _carved(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "extracted_files", schemas.EXTRACTED_FILES)


def _files_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "files_log", schemas.table_schema("files"))


def file_static_features(spark: SparkSession, tables: str) -> DataFrame:
    """Size, copies, byte entropy and histogram per distinct carved content."""
    return fo.file_static_features(_carved(spark, tables))


def static_feature_vector(spark: SparkSession, tables: str, width: int = fo.VECTOR_WIDTH) -> DataFrame:
    """The classifier's fixed-width input vector per distinct content."""
    return fo.static_feature_vectors(_carved(spark, tables), width)


def string_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Printable-string count and mean length per distinct content."""
    return fo.string_statistics(_carved(spark, tables))


def content_store(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Store each distinct content once, keyed by its SHA-256.

    First every file is hashed where it is read and one path picked per hash; then only
    the contents whose hash is not in the blob table ``<warehouse>/content_store`` yet
    are read from these paths and appended, so reruns add nothing.
    """
    store = f"{out_dir or warehouse_dir(spark)}/content_store"
    carved = _carved(spark, tables)
    found = stored_step(fo.content_identity(carved), "contents")
    new = found
    if sinks.path_exists(spark, store):
        new = found.join(spark.read.parquet(store).select("sha256"), "sha256", "left_anti")
    fo.contents_to_store(carved, stored_step(new, "new-contents")).write.mode("append").parquet(store)
    stored = spark.read.parquet(store).select("sha256", "blob_name", "content")
    return stored.join(found, "sha256").select("sha256", "blob_name", "size", "copies", "first_path", "content")


def file_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The documented files table: transfers with hosts, hash, size and carved path."""
    return fo.file_catalog(_files_log(spark, tables), _carved(spark, tables))


def session_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Each transfer traced to its connection, HTTP requests and DNS queries."""
    logs = read_log_tables(spark, tables)
    return fo.session_lineage(logs["files"], logs["conn"], logs["http"], logs["dns"])


def unseen_hashes(spark: SparkSession, tables: str) -> DataFrame:
    """Network hashes still lacking a score or an intel lookup."""
    return fo.unseen_hashes(_files_log(spark, tables),
                            read_table(spark, tables, "score_writes", schemas.SCORE_WRITES),
                            read_table(spark, tables, "intel_feed", schemas.INTEL_FEED))


def intel_enrich(spark: SparkSession, tables: str) -> DataFrame:
    """One merged reputation row per network hash."""
    return it.intel_enrich(_files_log(spark, tables), read_table(spark, tables, "intel_feed", schemas.INTEL_FEED))




def file_identity(spark: SparkSession, tables: str) -> DataFrame:
    """Path, byte size and SHA-256 of every carved file."""
    return fo.file_identity(_carved(spark, tables)).select("path", "size", "sha256")
