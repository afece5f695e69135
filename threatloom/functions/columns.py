"""Column expressions shared by the jobs.

Everything here builds a native Spark expression, so it runs inside
whole-stage code generation (or, for the higher-order array functions, in the
JVM interpreter) and never moves rows to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of one repeated character (any code point, newlines included).
CHAR_RUN = r"(?s)((.)\2*)"

# Anomaly-score severity bands of the host scorer, highest first:
# above 1 critical, above 0.2 high, above 0.05 medium, above 0.015 low, else normal.
ANOMALY_BANDS = ((1.0, "critical"), (0.2, "high"), (0.05, "medium"), (0.015, "low"))
ANOMALY_FLOOR = "normal"

# Alert severity: above 0.7 critical, else medium.
ALERT_BANDS = ((0.7, "critical"),)
ALERT_FLOOR = "medium"

# Topology-view bands: above 0.8 Critical, above 0.6 High, above 0.3 Medium, else Normal.
TOPOLOGY_BANDS = ((0.8, "Critical"), (0.6, "High"), (0.3, "Medium"))
TOPOLOGY_FLOOR = "Normal"

# Failed connection states (no established session).
FAILED_CONN_STATES = ("S0", "REJ", "RSTOS0", "RSTRH", "SH", "SHR")

# Weights of the correlated threat score: malware probability, bounded anomaly
# score and the threat-intel flag.
THREAT_WEIGHTS = (0.6, 0.25, 0.15)

# Raw classifier probabilities at or above this are published as exactly 0.95.
OVERRIDE_CUT = 0.25
OVERRIDE_VALUE = 0.95


def char_entropy(s: Column) -> Column:
    """Shannon entropy in bits of the characters of ``s``.

    -sum p*log2(p) over distinct characters (code points, case-sensitive,
    dots included), p being a character's share of the length.  NULL and the
    empty string give 0.

    The characters are sorted and joined so that equal characters form runs,
    which one native regular expression extracts; only the per-run sum is a
    lambda, so the cost is one sort plus one step per distinct character
    rather than a scan of the string per distinct character.
    """
    n = F.length(s).cast("double")
    runs = F.regexp_extract_all(F.array_join(F.sort_array(F.split(s, "")), ""), F.lit(CHAR_RUN), 1)
    ent = F.aggregate(runs, F.lit(0.0), lambda acc, r: acc - (F.length(r) / n) * F.log2(F.length(r) / n))
    return F.when(s.isNull() | (F.length(s) == 0), F.lit(0.0)).otherwise(ent)


def band(score: Column, bands: Sequence[tuple[float, str]], floor: str) -> Column:
    """Label ``score`` by strict lower bounds, highest first.

    NULL and NaN give NULL (NaN would otherwise compare above every bound).
    """
    expr = None
    for bound, label in bands:
        cond = score > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(floor))
    return F.when(score.isNull() | F.isnan(score), F.lit(None).cast("string")).otherwise(expr)


def anomaly_severity(score: Column) -> Column:
    return band(score, ANOMALY_BANDS, ANOMALY_FLOOR)


def alert_severity(score: Column) -> Column:
    return band(score, ALERT_BANDS, ALERT_FLOOR)


def topology_severity(score: Column) -> Column:
    return band(score, TOPOLOGY_BANDS, TOPOLOGY_FLOOR)


def probability_override(raw_prob: Column) -> Column:
    """Published probability: 0.95 at or above the cut, else the raw value."""
    return F.when(raw_prob >= F.lit(OVERRIDE_CUT), F.lit(OVERRIDE_VALUE)).otherwise(raw_prob)


def file_verdict(prob: Column) -> Column:
    """'Malware' above 0.5, 'Benign' in (0, 0.5], otherwise 'Suspicious'."""
    return (F.when(prob > 0.5, F.lit("Malware"))
            .when(prob > 0.0, F.lit("Benign"))
            .otherwise(F.lit("Suspicious")))


def bounded_anomaly_score(a: Column) -> Column:
    """Map an unbounded distance to [0, 1) monotonically: a / (1 + a)."""
    return a / (F.lit(1.0) + a)


def threat_score(malware_prob: Column, anomaly_score: Column, intel_flag: Column) -> Column:
    """Weighted threat score; a NULL term adds 0."""
    wp, wa, wi = THREAT_WEIGHTS
    return (F.lit(wp) * F.coalesce(malware_prob, F.lit(0.0))
            + F.lit(wa) * F.coalesce(bounded_anomaly_score(anomaly_score), F.lit(0.0))
            + F.lit(wi) * F.when(intel_flag, F.lit(1.0)).otherwise(F.lit(0.0)))


def round_half_up_2(x: Column) -> Column:
    """Round half away from zero to two decimals, as text with two digits."""
    return F.round(x.cast("decimal(38,18)"), 2).cast("decimal(38,2)").cast("string")


#: A date, alone or with a time to the minute or finer and an offset.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"


def _iso(text: Column) -> Column:
    # the cast alone would also take '2026' or '12:30' for an instant
    return F.when(F.trim(text).rlike(ISO_SHAPE), F.trim(text).try_cast("timestamp"))


def iso_instant(ts: Column) -> Column:
    """Parse ISO 8601 text to a timestamp; no offset means UTC; bad text gives NULL.

    Spark's own text-to-timestamp conversion accepts the ISO forms ('T' or
    space separator, up to six fractional digits, 'Z' or '+hh:mm' offsets).
    """
    return _iso(ts)


def date_or_instant(s: Column) -> Column:
    """Parse a date (midnight UTC) or an ISO instant; anything else gives NULL."""
    return _iso(s)


def nan_high_order(score: Column) -> Column:
    """Sort key placing NaN above every number and NULL below (ascending)."""
    return F.when(score.isNull(), F.lit(0)).when(F.isnan(score), F.lit(2)).otherwise(F.lit(1))


def epoch_to_iso(ts: Column) -> Column:
    """Epoch seconds as ISO 8601 UTC text with a '+00:00' offset.

    Microseconds are written only when non-zero ('...T00:00:00+00:00',
    '...T00:00:00.250000+00:00').
    """
    micros = F.round(ts * F.lit(1_000_000)).cast("long")
    t = F.timestamp_micros(micros)
    frac = F.when(F.pmod(micros, F.lit(1_000_000)) != 0, F.date_format(t, ".SSSSSS")).otherwise(F.lit(""))
    return F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("+00:00"))


def normalize_hash(h: Column) -> Column:
    """Hash as trimmed lower-case text."""
    return F.lower(F.trim(h))
