-- Distinct alerts rolled up per host.
SELECT ip AS entity, max(threat_score) AS max_threat_score, count(*) AS alerts,
       count(*) FILTER (WHERE lower(severity) = 'critical') AS critical_alerts,
       max(TRY_CAST(trim("timestamp") AS TIMESTAMP)) AS last_seen
FROM (SELECT DISTINCT * FROM alert_history) GROUP BY ip
