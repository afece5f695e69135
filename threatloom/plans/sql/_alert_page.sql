WITH page AS (
  SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(trim("timestamp") AS TIMESTAMP) DESC NULLS LAST, ip, sha256, details) AS INTEGER) AS rank,
         ip, sha256, threat_score, severity, type, "timestamp", details
  FROM alert_history
  ORDER BY TRY_CAST(trim("timestamp") AS TIMESTAMP) DESC NULLS LAST, ip, sha256, details
  LIMIT 100
)
