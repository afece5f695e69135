-- Hosts whose latest score exceeds 0.5, highest first, at most fifty.
-- include: _latest_hosts.sql
SELECT ip, anomaly_score, "timestamp" FROM latest
WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score) AND anomaly_score > 0.5
ORDER BY anomaly_score DESC, ip LIMIT 50
