-- Files received and sent per host, with their riskiest score and intel hits.
WITH -- include: _latest_probs.sql
, f AS (SELECT DISTINCT * FROM files_log WHERE sha256 IS NOT NULL),
pairs AS (
  SELECT DISTINCT ip, sha256, received FROM (
    SELECT unnest(rx_hosts) AS ip, sha256, TRUE AS received FROM f
    UNION ALL SELECT unnest(tx_hosts), sha256, FALSE FROM f)
  WHERE ip IS NOT NULL
),
bad AS (
  SELECT DISTINCT lower(trim(sha256)) AS sha256 FROM intel_feed WHERE known_malicious AND sha256 IS NOT NULL
)
SELECT p.ip, count(DISTINCT CASE WHEN received THEN p.sha256 END) AS files_received,
       count(DISTINCT CASE WHEN NOT received THEN p.sha256 END) AS files_sent,
       max(q.malware_prob) AS max_malware_prob,
       count(DISTINCT CASE WHEN q.malware_prob > 0.5 THEN p.sha256 END) AS malicious_files,
       count(DISTINCT b.sha256) AS intel_hits
FROM pairs p LEFT JOIN probs q ON p.sha256 = q.sha256 LEFT JOIN bad b ON p.sha256 = b.sha256
GROUP BY p.ip
