"""Sensor log readers and the unified, labelled log table.

Two inputs are supported:

* stored log tables (Parquet, one per log type, underscore names and a
  ``dataset`` column naming the capture), read by :func:`read_log_tables`;
* folders of JSON-lines sensor logs (``conn.log``, ``http.log``, ``dns.log``,
  ``files.log``; dotted field names), one folder per capture, read by
  :func:`log_scan` and :func:`labelled_log_load`.

Either way every log is read with a declared schema, so no job pays for schema
inference and a stray file cannot change a column's type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatloom.session import prepare_session, table_path
from threatloom.sources import schemas
from threatloom.sources.sinks import path_exists

#: Capture whose rows are labelled malicious (label 1); every other capture is 0.
MALICIOUS_DATASET = "malicious"


def read_table(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``base``.

    Also prepares the session for the jobs (UTC, a checkpoint folder).
    """
    prepare_session(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_log_table(spark: SparkSession, base: str, logtype: str) -> DataFrame:
    """A stored log table with its declared schema, whether its columns have dotted or underscore names.

    Raises ``ValueError`` when it has a column under both names.
    """
    declared = schemas.table_schema(logtype)
    table = read_table(spark, base, f"{logtype}_log")
    stored = dict(zip(sanitize_columns(table).columns, table.columns))
    names = [stored.get(f.name, f.name) for f in declared.fields]
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, declared.fields)])
    return read_table(spark, base, f"{logtype}_log", schema).toDF(*declared.names)


def read_log_tables(spark: SparkSession, base: str,
                    logtypes: Iterable[str] = schemas.LOG_TYPES) -> dict[str, DataFrame]:
    """Stored log tables ``<logtype>_log`` with their declared schemas."""
    return {lt: read_log_table(spark, base, lt) for lt in logtypes}


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Replace each '.' in top-level column names with '_'.

    Raises ``ValueError`` when two names collide after renaming, instead of
    silently producing duplicate columns.
    """
    new = [c.replace(".", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both become {name!r}")
        seen[name] = old
    return df.toDF(*new)


def label_of(dataset: Column) -> Column:
    """Row label: 1 for the malicious capture, else 0 (NULL dataset gives 0)."""
    return F.when(dataset == F.lit(MALICIOUS_DATASET), F.lit(1)).otherwise(F.lit(0)).cast("int")


def tag_provenance(df: DataFrame, logtype: str, dataset: str | None = None) -> DataFrame:
    """Add ``logtype`` and, when given, a constant ``dataset`` column."""
    out = df.withColumn("logtype", F.lit(logtype))
    if dataset is not None:
        out = out.withColumn("dataset", F.lit(dataset))
    return out


def _col_or(df: DataFrame, name: str, default: Column) -> Column:
    return F.col(name) if name in df.columns else default


def normalize_numerics(df: DataFrame) -> DataFrame:
    """Ports to int and byte counts to double.

    A log without byte columns gets 0.0; NULL values stay NULL.  ``try_cast``
    turns text such as ``-`` into NULL instead of failing the job.
    """
    out = df
    for port in ("id_orig_p", "id_resp_p"):
        if port in out.columns:
            out = out.withColumn(port, F.col(port).try_cast("int"))
    for b in ("orig_bytes", "resp_bytes"):
        if b in out.columns:
            out = out.withColumn(b, F.col(b).try_cast("double"))
        else:
            out = out.withColumn(b, F.lit(0.0))
    return out


def to_labelled(df: DataFrame, logtype: str, extra: Sequence[str] = ()) -> DataFrame:
    """Project one typed log onto the unified labelled-log columns (plus ``extra``)."""
    df = normalize_numerics(df)
    cols = []
    for field in schemas.LABELLED_LOG.fields:
        name = field.name
        if name == "logtype":
            c = F.lit(logtype)
        elif name == "label":
            c = label_of(F.col("dataset"))
        else:
            c = _col_or(df, name, F.lit(None))
        cols.append(c.cast(field.dataType).alias(name))
    return df.select(*cols, *extra)


def union_logs(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; missing columns become NULL, repeats stay."""
    frames = list(frames)
    if not frames:
        raise ValueError("no logs to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def labelled_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Unified labelled log table from typed logs keyed by log type."""
    return union_logs(to_labelled(df, lt) for lt, df in logs.items())


def _raw_sensor_logs(spark: SparkSession, dir_path: str):
    # Lines are read as text and parsed with the declared schema; a line that
    # does not parse keeps its text in _corrupt_record.  Parsing text (rather
    # than scanning JSON) keeps that column usable in any query shape.
    for lt in schemas.LOG_TYPES:
        path = f"{dir_path.rstrip('/')}/{lt}.log"
        if not path_exists(spark, path):
            continue
        schema = schemas.sensor_schema(lt).add("_corrupt_record", "string")
        options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
        parsed = (spark.read.text(path).where(F.trim(F.col("value")) != F.lit(""))
                  .select(F.from_json(F.col("value"), schema, options).alias("r")).select("r.*"))
        yield lt, sanitize_columns(parsed)


def log_scan(spark: SparkSession, dir_path: str, dataset: str) -> DataFrame:
    """Read the JSON-lines sensor logs in one capture folder.

    Reads exactly ``conn.log``, ``http.log``, ``dns.log`` and ``files.log``
    (not recursive) with declared schemas.  Lines that do not parse are left
    out of the result; :func:`log_scan_rejects` returns them.  Raises
    ``FileNotFoundError`` when the folder holds none of the logs.
    """
    frames = [to_labelled(raw.where(F.col("_corrupt_record").isNull()).withColumn("dataset", F.lit(dataset)), lt)
              for lt, raw in _raw_sensor_logs(spark, dir_path)]
    if not frames:
        raise FileNotFoundError(f"no sensor logs in {dir_path}")
    return union_logs(frames)


def log_scan_rejects(spark: SparkSession, dir_path: str, dataset: str) -> DataFrame:
    """Lines of a capture folder's sensor logs that are not valid JSON records."""
    frames = [raw.where(F.col("_corrupt_record").isNotNull())
              .select(F.lit(lt).alias("logtype"), F.lit(dataset).alias("dataset"), "ts", "_corrupt_record")
              for lt, raw in _raw_sensor_logs(spark, dir_path)]
    if not frames:
        raise FileNotFoundError(f"no sensor logs in {dir_path}")
    return union_logs(frames)


def labelled_log_load(spark: SparkSession, captures: Mapping[str, str]) -> DataFrame:
    """Union the sensor logs of several capture folders, ``{dataset: folder}``."""
    return union_logs(log_scan(spark, path, ds) for ds, path in captures.items())


def event_time(ts: Column) -> Column:
    """Epoch seconds as a UTC timestamp, rounded to the nearest microsecond."""
    return F.timestamp_micros(F.round(ts * F.lit(1_000_000)).cast("long"))


def normalize_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """All logs in one flat shape: event time, key, hosts, port and answers.

    Files have no ``id_*`` columns; their first sender and receiver stand in
    for source and destination.  DNS answers are joined with ',' in order.
    """
    frames = []
    for lt, df in logs.items():
        if lt == "files":
            src = F.try_element_at(F.col("tx_hosts"), F.lit(1))
            dst = F.try_element_at(F.col("rx_hosts"), F.lit(1))
            port = F.lit(None).cast("int")
            key = F.col("fuid")
        else:
            src, dst, port, key = F.col("id_orig_h"), F.col("id_resp_h"), F.col("id_resp_p"), F.col("uid")
        answers = F.array_join(F.col("answers"), ",") if lt == "dns" else F.lit(None).cast("string")
        frames.append(df.select(
            F.lit(lt).alias("logtype"), event_time(F.col("ts")).alias("event_time"),
            key.alias("key_id"), F.col("uid").alias("uid"), src.alias("src"), dst.alias("dst"),
            port.alias("dst_port"), answers.alias("answers"), F.col("dataset").alias("dataset"),
        ))
    return union_logs(frames)


def dataset_stats(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per log type and capture, plus an ``all`` row summing them."""
    ds = F.col("dataset")
    # aggregates without a key: a log without rows counts 0
    per_type = union_logs(df.agg(
        F.lit(lt).alias("logtype"), F.count(F.lit(1)).alias("total"),
        F.count_if(ds == "malicious").alias("malicious"),
        F.count_if(ds == "baseline").alias("baseline"),
        F.count_if(ds == "filetransfer").alias("filetransfer"),
        F.count_if(ds.isNull() | ~ds.isin("malicious", "baseline", "filetransfer")).alias("other"),
    ) for lt, df in logs.items())
    total = per_type.groupBy().agg(
        F.lit("all").alias("logtype"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("total", "malicious", "baseline", "filetransfer", "other")])
    return per_type.unionByName(total)
