"""Ingest of tab-separated sensor logs uploaded as raw lines.

Input rows are ``(file_name, line_no, line)``.  In each file, a
``#fields`` header names the tab-separated fields of the data lines after
it; other ``#`` lines and blank lines are skipped.  ``-`` is unset (NULL) and
``(empty)`` an empty string.

Headers are few (one per file, or one per rotation), so they are turned
into line ranges ``[header, next header)`` and joined to the data lines on
the file name with a range condition -- a broadcast when the header table
is small -- instead of a window that would sort each whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatloom.sources.logs import label_of

UNSET = "-"
EMPTY = "(empty)"

#: Output fields of connection logs: (sensor name, output name, kind).
CONN_FIELDS = (
    ("ts", "ts", "decimal"), ("uid", "uid", "text"), ("id.orig_h", "id_orig_h", "text"),
    ("id.orig_p", "id_orig_p", "int"), ("id.resp_h", "id_resp_h", "text"), ("id.resp_p", "id_resp_p", "int"),
    ("proto", "proto", "text"), ("service", "service", "text"), ("duration", "duration", "decimal"),
    ("orig_bytes", "orig_bytes", "long"), ("resp_bytes", "resp_bytes", "long"),
    ("conn_state", "conn_state", "text"), ("history", "history", "text"),
)

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_RE = r"^[+-]?[0-9]+\z"


def _value(raw: Column) -> Column:
    return F.when(raw == F.lit(UNSET), F.lit(None).cast("string")) \
        .when(raw == F.lit(EMPTY), F.lit("")).otherwise(raw)


def checked_tsv_lines(lines: DataFrame, fields=CONN_FIELDS) -> DataFrame:
    """Data lines with their typed fields, and why a line is invalid (``reason``, else NULL).

    Also usable on streams of lines with a static header table.
    """
    is_header = F.col("line").startswith("#")
    is_blank = F.trim(F.col("line")) == F.lit("")
    headers = (lines.where(F.col("line").startswith("#fields"))
               .select("file_name", F.col("line_no").alias("h_no"),
                       F.slice(F.split(F.col("line"), "\t"), 2, F.size(F.split(F.col("line"), "\t"))).alias("names")))
    hw = Window.partitionBy("file_name").orderBy("h_no")
    ranges = headers.withColumn("h_end", F.lead("h_no").over(hw))
    data = lines.where(~is_header & ~is_blank)
    joined = data.join(
        ranges.alias("h"),
        (data["file_name"] == F.col("h.file_name")) & (data["line_no"] > F.col("h.h_no"))
        & (F.col("h.h_end").isNull() | (data["line_no"] < F.col("h.h_end"))),
        "left").select(data["file_name"], data["line_no"], data["line"], F.col("h.names").alias("names"))
    values = F.split(F.col("line"), "\t", -1)
    typed, checks = [], []
    for sensor, out, kind in fields:
        pos = F.array_position(F.col("names"), F.lit(sensor))
        raw = F.when(pos > 0, F.get(values, (pos - 1).cast("int")))
        v = _value(raw)
        if kind == "decimal":
            checks.append(v.isNull() | v.rlike(DECIMAL_RE))
            typed.append(v.try_cast("double").alias(out))
        elif kind in ("int", "long"):
            t = v.try_cast(kind)
            checks.append(v.isNull() | (v.rlike(INTEGER_RE) & t.isNotNull()))
            typed.append(t.alias(out))
        else:
            typed.append(v.alias(out))
    numbers_ok = checks[0]
    for c in checks[1:]:
        numbers_ok = numbers_ok & c
    reason = (F.when(F.col("names").isNull(), F.lit("no #fields header before the line"))
              .when(F.size(values) != F.size(F.col("names")), F.lit("field count differs from #fields"))
              .when(~numbers_ok, F.lit("a numeric field does not parse")))
    dataset = F.substring_index(F.col("file_name"), "/", 1)
    return joined.select("file_name", "line_no", dataset.alias("dataset"), label_of(dataset).alias("label"), *typed,
                         "line", reason.alias("reason"))


def split_checked(checked: DataFrame, logtype: str = "conn") -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined lines with a reason) from checked lines."""
    bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason", F.lit(logtype).alias("logtype"))
    return checked.where(F.col("reason").isNull()).drop("line", "reason"), bad


def parse_tsv_lines(lines: DataFrame, fields=CONN_FIELDS, logtype: str = "conn") -> tuple[DataFrame, DataFrame]:
    """Split uploaded lines into (valid typed rows, quarantined lines with a reason)."""
    return split_checked(checked_tsv_lines(lines, fields), logtype)


def line_counts(lines: DataFrame, valid: DataFrame) -> DataFrame:
    """Per file: valid, invalid and header lines."""
    per_file = lines.groupBy("file_name").agg(
        F.count_if(F.col("line").startswith("#")).alias("header_lines"),
        F.count_if(~F.col("line").startswith("#") & (F.trim(F.col("line")) != F.lit(""))).alias("data_lines"))
    ok = valid.groupBy("file_name").agg(F.count(F.lit(1)).alias("valid_lines"))
    return (per_file.join(ok, "file_name", "left")
            .select("file_name", F.coalesce(F.col("valid_lines"), F.lit(0)).cast("long").alias("valid_lines"),
                    (F.col("data_lines") - F.coalesce(F.col("valid_lines"), F.lit(0))).cast("long").alias("invalid_lines"),
                    F.col("header_lines").cast("long").alias("header_lines")))
