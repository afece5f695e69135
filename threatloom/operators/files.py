"""Carved files: identity, static features, storage and catalogue.

Files are identified by the SHA-256 of their bytes.  Copies are common (one
small page can be a third of all carved files), so per-file work happens in
the scan's tasks and the results -- never the content -- are de-duplicated
by hash with a partial aggregate: each map task forwards one row per
distinct hash it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatloom.functions.bytes import byte_histogram, histogram_entropy, printable_runs

#: Width of the classifier's static feature vector.
VECTOR_WIDTH = 2381

#: Slots filled by the static features: size, entropy and the 256-bin histogram.
FILLED_SLOTS = 258


def file_identity(files: DataFrame) -> DataFrame:
    """Add ``sha256`` (lower-case hex) and ``size`` (bytes) to carved files."""
    return (files.withColumn("sha256", F.sha2(F.col("content"), 256))
            .withColumn("size", F.octet_length(F.col("content")).cast("long")))


def file_static_features(files: DataFrame) -> DataFrame:
    """Per distinct content: size, copies, byte entropy and histogram."""
    per_file = file_identity(files).select("sha256", "size", byte_histogram(F.col("content")).alias("histogram"))
    distinct = per_file.groupBy("sha256").agg(
        F.first("size").alias("size"), F.count(F.lit(1)).alias("copies"),
        F.first("histogram").alias("histogram"))
    return distinct.select("sha256", "size", "copies", histogram_entropy(F.col("histogram")).alias("entropy"),
                           "histogram")


def static_vector(size, entropy, histogram, width: int = VECTOR_WIDTH):
    """Classifier input: size, entropy, histogram, then zeros up to ``width``."""
    if width < FILLED_SLOTS:
        raise ValueError(f"width must be at least {FILLED_SLOTS}")
    pad = F.array_repeat(F.lit(0.0), width - FILLED_SLOTS)
    return F.concat(F.array(size.cast("double"), entropy), histogram, pad).cast("array<float>")


def static_feature_vectors(files: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """One fixed-width float vector per distinct content."""
    feats = file_static_features(files)
    return feats.select("sha256", static_vector(F.col("size"), F.col("entropy"), F.col("histogram"), width)
                        .alias("features"))


def string_statistics(files: DataFrame) -> DataFrame:
    """Printable-string count and mean length per distinct content."""
    runs = printable_runs(F.col("content"))
    lengths = F.transform(runs, lambda r: F.length(r))
    per_file = file_identity(files).select(
        "sha256", F.size(runs).cast("long").alias("num_strings"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x).alias("total_len"))
    return (per_file.groupBy("sha256").agg(F.first("num_strings").alias("num_strings"),
                                            F.first("total_len").alias("total_len"))
            .select("sha256", "num_strings",
                    F.when(F.col("num_strings") > 0, F.col("total_len") / F.col("num_strings"))
                    .otherwise(F.lit(0.0)).alias("avg_string_length")))


def content_identity(files: DataFrame) -> DataFrame:
    """Size, copies and first path of each distinct content, without the content."""
    return file_identity(files).groupBy("sha256").agg(
        F.first("size").alias("size"), F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"))


#: Up to this many paths are sent to all tasks to pick contents in the scan; beyond, they are joined by a shuffle.
SENT_PATHS = 500_000


def contents_to_store(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """(sha256, blob_name, size, content) for the ``wanted`` contents (sha256, size, first_path).

    Only the file at a content's first path is read for it.  The paths are matched in
    the scan while they fit all tasks, so that no content passes a sort or shuffle.
    """
    paths = wanted.select("sha256", "size", F.col("first_path").alias("path"))
    if paths.count() <= SENT_PATHS:
        paths = F.broadcast(paths)
    return files.select("path", "content").join(paths, "path").select(
        "sha256", F.concat(F.col("sha256"), F.lit(".bin")).alias("blob_name"), "size", "content")


def carved_fuid(path):
    """The transfer id a carved file's name ends with (after the last '-')."""
    return F.regexp_extract(path, r"-([^-/]+)$", 1)


def carved_by_fuid(files: DataFrame) -> DataFrame:
    """Carved files keyed by transfer id: path, byte length and content hash."""
    ident = file_identity(files).withColumn("fuid", carved_fuid(F.col("path")))
    return ident.groupBy("fuid").agg(
        F.min("path").alias("file_path"),
        F.min_by("size", "path").alias("carved_size"),
        F.min_by("sha256", "path").alias("carved_sha256"))


def _null_if_empty(name: str):
    # an empty host list explodes to one NULL host, like a NULL list
    return F.when(F.size(F.col(name)) > 0, F.col(name))


def file_catalog(files_log: DataFrame, carved: DataFrame) -> DataFrame:
    """One row per (transfer, sender, receiver) with hash, size and carved path."""
    transfers = (files_log.distinct()
                 .withColumn("src_ip", F.explode_outer(F.array_distinct(_null_if_empty("tx_hosts"))))
                 .withColumn("dst_ip", F.explode_outer(F.array_distinct(_null_if_empty("rx_hosts")))))
    c = carved_by_fuid(carved).select("fuid", "file_path", "carved_size")
    return (transfers.join(c, "fuid", "left")
            .select("fuid", "src_ip", "dst_ip", "sha256", "mime_type",
                    F.coalesce(F.col("carved_size"), F.col("total_bytes")).cast("long").alias("size"),
                    F.col("ts").alias("timestamp"), "file_path", F.col("uid").alias("zeek_session")))


def distinct_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per distinct input row, projected to ``keep`` plus a row digest.

    Equal rows have equal digests (SHA-256 of the row as JSON), so the
    de-duplicating shuffle carries the kept columns and a 64-character
    digest instead of whole rows -- HTTP rows hold URIs of many kilobytes.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
    return df.select(*keep, digest.alias("_row")).distinct()


def session_lineage(files_log: DataFrame, conn: DataFrame, http: DataFrame, dns: DataFrame) -> DataFrame:
    """Each transfer traced to its connection and that connection's HTTP and DNS rows.

    Every side is reduced to one row per key before joining, so a transfer
    is never multiplied.
    """
    transfers = files_log.dropDuplicates(["fuid"]).select("fuid", "uid", "sha256")
    # only the connections that carried a file: all logs are cut to them before any aggregate
    used = files_log.select("uid").where(F.col("uid").isNotNull()).distinct()
    conn, http, dns = (df.join(used, "uid", "left_semi") for df in (conn, http, dns))
    conns = conn.groupBy("uid").agg(F.min_by(F.struct("id_orig_h", "id_resp_h", "id_resp_p", "ts"), "ts").alias("c"))
    reqs = distinct_rows(http, ["uid", "host"]).groupBy("uid").agg(
        F.count(F.lit(1)).alias("http_requests"),
        F.sort_array(F.collect_set(F.lower(F.col("host")))).alias("http_hosts"))
    lookups = distinct_rows(dns, ["uid"]).groupBy("uid").agg(F.count(F.lit(1)).alias("dns_queries"))
    j = (transfers.join(conns, "uid", "left").join(reqs, "uid", "left").join(lookups, "uid", "left"))
    return j.select(
        "fuid", "uid", "sha256", F.col("c").isNotNull().alias("conn_found"),
        F.col("c.id_orig_h").alias("id_orig_h"), F.col("c.id_resp_h").alias("id_resp_h"),
        F.col("c.id_resp_p").alias("id_resp_p"), F.col("c.ts").alias("conn_ts"),
        F.coalesce(F.col("http_requests"), F.lit(0)).cast("long").alias("http_requests"),
        F.coalesce(F.col("http_hosts"), F.array().cast("array<string>")).alias("http_hosts"),
        F.coalesce(F.col("dns_queries"), F.lit(0)).cast("long").alias("dns_queries"))


def unseen_hashes(files_log: DataFrame, score_writes: DataFrame, intel: DataFrame) -> DataFrame:
    """Network hashes still lacking a model score or a threat-intel entry."""
    hashes = (files_log.where(F.col("sha256").isNotNull()).groupBy("sha256")
              .agg(F.count(F.lit(1)).alias("transfers")))
    scored = score_writes.select("sha256").distinct().withColumn("scored", F.lit(True))
    known = (intel.select(F.lower(F.trim(F.col("sha256"))).alias("sha256")).where(F.col("sha256").isNotNull())
             .distinct().withColumn("known", F.lit(True)))
    j = hashes.join(scored, "sha256", "left").join(known, "sha256", "left")
    return (j.select("sha256", F.col("scored").isNull().alias("needs_score"),
                     F.col("known").isNull().alias("needs_intel"), "transfers")
            .where(F.col("needs_score") | F.col("needs_intel")))
