"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

#: Tables registered as DuckDB views for reference SQL.
TABLES = ("conn_log", "http_log", "dns_log", "files_log", "extracted_files", "conn_tsv_lines", "sensor_json_lines",
          "training_samples", "intel_feed", "network_anomalies", "score_writes", "alert_history")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    """A comparable, hashable form of a value: floats rounded, -0.0 cleared."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0 or not math.isfinite(f):
            return f + 0.0
        mag = math.floor(math.log10(abs(f)))
        return round(f, max(0, digits - 1 - mag) if mag < digits else 0) + 0.0 if abs(f) >= 1 else round(f, digits + 3) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v.asDict().values())
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(a, b, limit: int = 5):
    """Rows only in a and only in b (multiset), at most ``limit`` of each."""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
