-- Totals of the current alert page.
-- include: _alert_page.sql
SELECT count(*) AS total, count(*) FILTER (WHERE severity = 'critical') AS critical,
       avg(threat_score) AS avg_threat_score
FROM page
