"""Declared schemas for every table the jobs read or publish.

Sensor logs are read with these schemas instead of inferring one per file:
inference costs an extra pass over the data and lets one odd file change a
column's type.  The JSON-lines variants keep the sensor's dotted field names
(``id.orig_h``); :func:`threatloom.sources.logs.sanitize_columns` turns them
into the underscore names used everywhere else.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONN_FIELDS = [
    ("ts", D), ("uid", S), ("id.orig_h", S), ("id.orig_p", I), ("id.resp_h", S),
    ("id.resp_p", I), ("proto", S), ("service", S), ("duration", D), ("orig_bytes", L),
    ("resp_bytes", L), ("conn_state", S), ("history", S),
]
HTTP_FIELDS = [
    ("ts", D), ("uid", S), ("id.orig_h", S), ("id.orig_p", I), ("id.resp_h", S),
    ("id.resp_p", I), ("trans_depth", I), ("method", S), ("host", S), ("uri", S),
    ("referrer", S), ("user_agent", S), ("status_code", I), ("request_body_len", L),
    ("response_body_len", L),
]
DNS_FIELDS = [
    ("ts", D), ("uid", S), ("id.orig_h", S), ("id.orig_p", I), ("id.resp_h", S),
    ("id.resp_p", I), ("proto", S), ("trans_id", I), ("query", S), ("qtype_name", S),
    ("rcode_name", S), ("answers", T.ArrayType(S)), ("rejected", B),
]
FILES_FIELDS = [
    ("ts", D), ("fuid", S), ("uid", S), ("tx_hosts", T.ArrayType(S)),
    ("rx_hosts", T.ArrayType(S)), ("source", S), ("depth", I), ("mime_type", S),
    ("duration", D), ("seen_bytes", L), ("total_bytes", L), ("md5", S), ("sha1", S),
    ("sha256", S),
]

#: Sensor field lists by log type, with the sensor's own (dotted) names.
SENSOR_FIELDS = {"conn": CONN_FIELDS, "http": HTTP_FIELDS, "dns": DNS_FIELDS, "files": FILES_FIELDS}

#: Log types in the order they are unioned.
LOG_TYPES = ("conn", "http", "dns", "files")


def sensor_schema(logtype: str) -> T.StructType:
    """Schema of one JSON-lines sensor log, dotted names as written."""
    return _struct(SENSOR_FIELDS[logtype])


def table_schema(logtype: str) -> T.StructType:
    """Schema of a stored log table: underscore names plus ``dataset``."""
    fields = [(n.replace(".", "_"), t) for n, t in SENSOR_FIELDS[logtype]]
    return _struct(fields + [("dataset", S)])


#: The unified, labelled log table (one row per sensor record).
LABELLED_LOG = _struct([
    ("logtype", S), ("dataset", S), ("label", I), ("ts", D), ("uid", S), ("id_orig_h", S),
    ("id_orig_p", I), ("id_resp_h", S), ("id_resp_p", I), ("orig_bytes", D), ("resp_bytes", D),
    ("conn_state", S), ("query", S), ("fuid", S), ("sha256", S),
])

#: Stored per-host anomaly features, as the anomaly history keeps them.
ANOMALY_FEATURES = _struct([
    ("num_connections", L), ("unique_dst_ips", L), ("avg_bytes_sent", D),
    ("avg_bytes_received", D), ("dns_entropy", D), ("rare_ports_count", L),
])

#: The append-only host score history.
NETWORK_ANOMALIES = _struct([
    ("ip", S), ("anomaly_score", D), ("features", ANOMALY_FEATURES), ("timestamp", D),
])

EXPLANATION = T.ArrayType(T.StructType([
    T.StructField("feature_index", I, True), T.StructField("shap_value", D, True),
]))

#: The scorer's write log: one row per write of a file score.
SCORE_WRITES = _struct([
    ("sha256", S), ("malware_prob", D), ("shap_explanations", EXPLANATION),
    ("model_version", S), ("timestamp", D),
])

#: Published alerts as earlier runs stored them (time as ISO text).
ALERT_HISTORY = _struct([
    ("ip", S), ("sha256", S), ("threat_score", D), ("severity", S), ("type", S),
    ("timestamp", S), ("details", S),
])

#: Threat-intel feed entries.
INTEL_FEED = _struct([
    ("sha256", S), ("feed", S), ("known_malicious", B), ("tags", T.ArrayType(S)),
    ("first_seen", S), ("timestamp", D),
])

#: Carved files as stored in a table.
EXTRACTED_FILES = _struct([("path", S), ("modification_time", T.TimestampType()), ("content", T.BinaryType())])

#: Raw lines of sensor logs, tab-separated or JSON.
LOG_LINES = _struct([("file_name", S), ("line_no", L), ("line", S)])
