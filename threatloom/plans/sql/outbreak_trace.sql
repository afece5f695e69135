-- How each malicious file spread from host to host.
WITH RECURSIVE latest AS (
  SELECT sha256, max(malware_prob) AS prob FROM score_writes w WHERE malware_prob IS NOT NULL AND timestamp = (
    SELECT max(timestamp) FROM score_writes x WHERE x.sha256 = w.sha256 AND x.malware_prob IS NOT NULL) GROUP BY sha256
), signs AS (
  SELECT lower(trim(sha256)) AS sha256, timestamp, TRUE AS listed FROM intel_feed WHERE known_malicious
  UNION ALL SELECT sha256, timestamp, FALSE FROM score_writes WHERE malware_prob > 0.5 AND NOT isnan(malware_prob)
), flagged AS (
  SELECT sha256, min(timestamp) AS flagged_at FROM signs GROUP BY sha256
  HAVING bool_or(listed) OR sha256 IN (SELECT sha256 FROM latest WHERE prob > 0.5 AND NOT isnan(prob))
), transfers AS (
  SELECT DISTINCT f.sha256, ts, tx_hosts, coalesce(rx_hosts, []) AS rx_hosts FROM files_log f JOIN flagged USING (sha256)
), sent AS (
  SELECT sha256, ts, unnest(tx_hosts) AS ip, rx_hosts FROM transfers
), got AS (
  SELECT sha256, ts, unnest(rx_hosts) AS ip, tx_hosts FROM transfers
), first AS (
  SELECT sha256, ip, min(ts) AS first_seen FROM (SELECT sha256, ts, ip FROM sent UNION ALL SELECT sha256, ts, ip FROM got)
  WHERE ip IS NOT NULL GROUP BY sha256, ip
), senders AS (
  SELECT sha256, ts, ip, unnest(tx_hosts) AS sender FROM got
), sources AS (
  SELECT f.*, CASE WHEN NOT EXISTS (SELECT 1 FROM sent s WHERE s.sha256 = f.sha256 AND s.ip = f.ip AND s.ts = f.first_seen)
    THEN (SELECT min(sender) FROM senders g WHERE g.sha256 = f.sha256 AND g.ip = f.ip AND g.ts = f.first_seen) END AS source_ip FROM first f
), traced AS (
  SELECT sha256, ip, 0 AS generation FROM sources WHERE source_ip IS NULL
  UNION ALL SELECT s.sha256, s.ip, t.generation + 1 FROM sources s JOIN traced t ON s.sha256 = t.sha256 AND s.source_ip = t.ip
), passed AS (
  SELECT sha256, ip, count(DISTINCT receiver) FILTER (receiver <> ip) AS n
  FROM (SELECT sha256, ip, unnest(rx_hosts) AS receiver FROM sent) GROUP BY sha256, ip
)
SELECT sha256, ip, first_seen, flagged_at, source_ip, generation, coalesce(n, 0) AS passed_to
FROM sources JOIN traced USING (sha256, ip) JOIN flagged USING (sha256) LEFT JOIN passed USING (sha256, ip)
