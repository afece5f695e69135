-- Fan-in, fan-out, band, alerts and risky peers per traffic-graph node.
-- include: _latest_hosts.sql
, e AS (
  SELECT id_orig_h AS src, id_resp_h AS dst, count(*) AS c FROM conn_log
  WHERE id_orig_h IS NOT NULL AND id_resp_h IS NOT NULL GROUP BY 1, 2
),
sides AS (
  SELECT src AS ip, dst AS peer, TRUE AS outgoing, c FROM e
  UNION ALL SELECT dst, src, FALSE, c FROM e
),
deg AS (
  SELECT ip, count(*) FILTER (WHERE outgoing) AS fan_out, count(*) FILTER (WHERE NOT outgoing) AS fan_in,
         CAST(coalesce(sum(c) FILTER (WHERE outgoing), 0) AS BIGINT) AS conns_out,
         CAST(coalesce(sum(c) FILTER (WHERE NOT outgoing), 0) AS BIGINT) AS conns_in
  FROM sides GROUP BY ip
),
banded AS (
  SELECT ip, anomaly_score,
         CASE WHEN anomaly_score IS NULL OR isnan(anomaly_score) THEN NULL
              WHEN anomaly_score > 0.8 THEN 'Critical' WHEN anomaly_score > 0.6 THEN 'High'
              WHEN anomaly_score > 0.3 THEN 'Medium' ELSE 'Normal' END AS band
  FROM latest
),
risky AS (
  SELECT s.ip, count(DISTINCT s.peer) AS n FROM sides s JOIN banded b ON s.peer = b.ip
  WHERE s.ip <> s.peer AND b.band IN ('Critical', 'High') GROUP BY s.ip
),
al AS (
  SELECT ip, count(*) AS alerts, max(threat_score) AS max_threat_score
  FROM (SELECT DISTINCT * FROM alert_history) GROUP BY ip
)
SELECT d.ip, d.fan_out, d.fan_in, d.conns_out, d.conns_in, b.anomaly_score, b.band,
       coalesce(a.alerts, 0) AS alerts, a.max_threat_score, coalesce(r.n, 0) AS high_risk_peers
FROM deg d LEFT JOIN banded b ON d.ip = b.ip LEFT JOIN al a ON d.ip = a.ip LEFT JOIN risky r ON d.ip = r.ip
