-- One alert per suspicious host, linked to its riskiest scored file.
-- include: _latest_hosts.sql
, sus AS (
  SELECT ip, anomaly_score FROM latest
  WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score) AND anomaly_score > 0.5
  ORDER BY anomaly_score DESC, ip LIMIT 50
),
-- include: _latest_probs.sql
, pairs AS (
  SELECT DISTINCT h AS ip, sha256 FROM (
    SELECT unnest(tx_hosts) AS h, sha256 FROM files_log WHERE sha256 IS NOT NULL
    UNION ALL SELECT unnest(rx_hosts), sha256 FROM files_log WHERE sha256 IS NOT NULL)
  WHERE h IS NOT NULL
),
best AS (
  SELECT p.ip, arg_min(p.sha256, (-q.malware_prob, p.sha256)) AS sha256
  FROM pairs p JOIN probs q ON p.sha256 = q.sha256 GROUP BY p.ip
)
SELECT s.ip, coalesce(b.sha256, 'Unknown') AS sha256, s.anomaly_score AS threat_score,
       CASE WHEN s.anomaly_score > 0.7 THEN 'critical' ELSE 'medium' END AS severity,
       'Network + Malware Linked' AS type,
       'High anomaly score (' || CAST(round(CAST(s.anomaly_score AS DECIMAL(38, 18)), 2) AS DECIMAL(38, 2)) ||
         ') linked with suspicious file analysis.' AS details,
       1773014400.0 AS "timestamp", '2026-03-09T00:00:00+00:00' AS timestamp_iso
FROM sus s LEFT JOIN best b ON s.ip = b.ip
