-- The first page of distinct alerts with a score of at least 0, ranked by severity, score and time.
WITH d AS (SELECT DISTINCT * FROM alert_history WHERE threat_score >= 0),
r AS (
  SELECT row_number() OVER (ORDER BY
           CASE lower(severity) WHEN 'critical' THEN 0 WHEN 'high' THEN 1 WHEN 'medium' THEN 2 WHEN 'low' THEN 3 ELSE 4 END,
           threat_score DESC NULLS LAST, TRY_CAST(trim("timestamp") AS TIMESTAMP) DESC NULLS LAST,
           ip, sha256, type, details) AS rank, *
  FROM d
)
SELECT rank, ip, sha256, threat_score, severity, type, "timestamp", details FROM r WHERE rank <= 100
