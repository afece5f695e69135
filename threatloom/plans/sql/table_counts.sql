-- Record counts of the published score tables.
SELECT 'network_anomalies' AS table_name, count(*) AS records, count(DISTINCT ip) AS hosts FROM network_anomalies
UNION ALL
SELECT 'ml_scores', count(DISTINCT sha256), CAST(NULL AS BIGINT) FROM score_writes
