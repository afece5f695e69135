WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY "timestamp" DESC, anomaly_score DESC NULLS LAST) AS rn,
         count(DISTINCT "timestamp") OVER (PARTITION BY ip) AS runs
  FROM network_anomalies
),
latest AS (
  SELECT ip, anomaly_score,
         CASE WHEN anomaly_score IS NULL OR isnan(anomaly_score) THEN NULL
              WHEN anomaly_score > 1 THEN 'critical' WHEN anomaly_score > 0.2 THEN 'high'
              WHEN anomaly_score > 0.05 THEN 'medium' WHEN anomaly_score > 0.015 THEN 'low'
              ELSE 'normal' END AS severity,
         "timestamp", features.num_connections AS num_connections, features.unique_dst_ips AS unique_dst_ips,
         features.avg_bytes_sent AS avg_bytes_sent, features.avg_bytes_received AS avg_bytes_received,
         features.dns_entropy AS dns_entropy, features.rare_ports_count AS rare_ports_count, runs
  FROM ranked WHERE rn = 1
)
