-- Ranked hosts with their topology band (default filters keep all).
-- include: _latest_hosts.sql
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, ip) AS INTEGER) AS rank, ip, anomaly_score
  FROM latest WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)
  ORDER BY anomaly_score DESC, ip LIMIT 300
)
SELECT rank, ip, anomaly_score,
       CASE WHEN anomaly_score > 0.8 THEN 'Critical' WHEN anomaly_score > 0.6 THEN 'High'
            WHEN anomaly_score > 0.3 THEN 'Medium' ELSE 'Normal' END AS band
FROM top WHERE anomaly_score >= 0
