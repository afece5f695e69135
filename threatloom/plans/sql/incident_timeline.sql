-- Linked evidence on every alerted host, with the number of earlier events.
WITH latest AS (
  SELECT sha256, max_by(malware_prob, struct_pack(t := "timestamp", p := malware_prob)) AS prob
  FROM score_writes WHERE malware_prob IS NOT NULL GROUP BY sha256),
moved AS (
  SELECT f.*, prob FROM (SELECT DISTINCT * FROM files_log) f JOIN latest USING (sha256) WHERE prob > 0.5 AND NOT isnan(prob)),
events AS (
  SELECT ip, TRY_CAST(trim("timestamp") AS TIMESTAMP) AS event_time, 'alert' AS kind, nullif(sha256, 'Unknown') AS sha256,
         NULL AS fuid, threat_score AS score FROM (SELECT DISTINCT * FROM alert_history)
  UNION ALL
  SELECT ip, make_timestamp(CAST(round("timestamp" * 1000000) AS BIGINT)), 'anomaly', NULL, NULL, anomaly_score
  FROM (SELECT DISTINCT * FROM network_anomalies) WHERE anomaly_score > 0.5 AND NOT isnan(anomaly_score)
  UNION ALL
  SELECT unnest(list_distinct(rx_hosts)), make_timestamp(CAST(round(ts * 1000000) AS BIGINT)), 'received', sha256, fuid, prob FROM moved
  UNION ALL
  SELECT unnest(list_distinct(tx_hosts)), make_timestamp(CAST(round(ts * 1000000) AS BIGINT)), 'sent', sha256, fuid, prob FROM moved)
SELECT ip, event_time, kind, sha256, fuid, score,
       CASE WHEN event_time IS NOT NULL THEN rank() OVER (PARTITION BY ip, event_time IS NULL ORDER BY event_time) - 1 END AS earlier_events
FROM events WHERE ip IN (SELECT ip FROM alert_history)
