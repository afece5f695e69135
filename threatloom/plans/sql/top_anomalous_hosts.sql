-- The 300 highest latest scores with the total host count.
-- include: _latest_hosts.sql
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, ip) AS INTEGER) AS rank, ip, anomaly_score, severity,
       (SELECT count(DISTINCT ip) FROM network_anomalies) AS total_count
FROM latest WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)
ORDER BY anomaly_score DESC, ip LIMIT 300
