-- Weighted threat score per (sender, file), kept above 0.5.
-- include: _latest_hosts.sql
, -- include: _latest_probs.sql
, pairs AS (
  SELECT DISTINCT h AS ip, sha256 FROM (SELECT unnest(tx_hosts) AS h, sha256 FROM files_log WHERE sha256 IS NOT NULL)
  WHERE h IS NOT NULL
),
bad AS (
  SELECT DISTINCT lower(trim(sha256)) AS sha256 FROM intel_feed WHERE known_malicious AND sha256 IS NOT NULL
),
j AS (
  SELECT p.ip, p.sha256, q.malware_prob,
         CASE WHEN l.anomaly_score IS NULL OR isnan(l.anomaly_score) THEN NULL ELSE l.anomaly_score END AS anomaly_score,
         (b.sha256 IS NOT NULL) AS intel_flag
  FROM pairs p LEFT JOIN probs q ON p.sha256 = q.sha256 LEFT JOIN latest l ON p.ip = l.ip
  LEFT JOIN bad b ON p.sha256 = b.sha256
),
s AS (
  SELECT *, 0.6 * coalesce(malware_prob, 0.0) + 0.25 * coalesce(anomaly_score / (1.0 + anomaly_score), 0.0)
            + 0.15 * CASE WHEN intel_flag THEN 1.0 ELSE 0.0 END AS threat_score
  FROM j
)
SELECT ip, sha256, malware_prob, anomaly_score, intel_flag, threat_score,
       CASE WHEN threat_score > 0.7 THEN 'critical' ELSE 'medium' END AS severity, 1773014400.0 AS "timestamp"
FROM s WHERE threat_score > 0.5
