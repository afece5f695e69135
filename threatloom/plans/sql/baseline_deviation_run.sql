-- Departure of the hosts of other captures from those of the baseline capture.
-- include: _host_rows.sql
, features AS (
  SELECT dataset, ip, count(*) AS conn_count, count(DISTINCT dst) AS unique_dest_ips,
    CAST(coalesce(sum(orig_bytes), 0) AS DOUBLE) AS total_orig_bytes, CAST(coalesce(sum(resp_bytes), 0) AS DOUBLE) AS total_resp_bytes,
    coalesce(avg(CASE WHEN is_dns THEN dns_entropy END), 0.0) AS avg_dns_entropy, count(*) FILTER (WHERE rare_port) AS rare_port_count
  FROM flagged GROUP BY dataset, ip
), normal AS (
  SELECT
    avg(conn_count) AS m_conn_count, stddev_samp(conn_count) AS s_conn_count,
    avg(unique_dest_ips) AS m_unique_dest_ips, stddev_samp(unique_dest_ips) AS s_unique_dest_ips,
    avg(total_orig_bytes) AS m_total_orig_bytes, stddev_samp(total_orig_bytes) AS s_total_orig_bytes,
    avg(total_resp_bytes) AS m_total_resp_bytes, stddev_samp(total_resp_bytes) AS s_total_resp_bytes,
    avg(avg_dns_entropy) AS m_avg_dns_entropy, stddev_samp(avg_dns_entropy) AS s_avg_dns_entropy,
    avg(rare_port_count) AS m_rare_port_count, stddev_samp(rare_port_count) AS s_rare_port_count
  FROM features WHERE dataset = 'baseline'
), scores AS (
  SELECT dataset, ip,
    CASE WHEN s.s_conn_count > 0 THEN (f.conn_count - s.m_conn_count) / s.s_conn_count ELSE 0.0 END AS z_conn_count,
    CASE WHEN s.s_unique_dest_ips > 0 THEN (f.unique_dest_ips - s.m_unique_dest_ips) / s.s_unique_dest_ips ELSE 0.0 END AS z_unique_dest_ips,
    CASE WHEN s.s_total_orig_bytes > 0 THEN (f.total_orig_bytes - s.m_total_orig_bytes) / s.s_total_orig_bytes ELSE 0.0 END AS z_total_orig_bytes,
    CASE WHEN s.s_total_resp_bytes > 0 THEN (f.total_resp_bytes - s.m_total_resp_bytes) / s.s_total_resp_bytes ELSE 0.0 END AS z_total_resp_bytes,
    CASE WHEN s.s_avg_dns_entropy > 0 THEN (f.avg_dns_entropy - s.m_avg_dns_entropy) / s.s_avg_dns_entropy ELSE 0.0 END AS z_avg_dns_entropy,
    CASE WHEN s.s_rare_port_count > 0 THEN (f.rare_port_count - s.m_rare_port_count) / s.s_rare_port_count ELSE 0.0 END AS z_rare_port_count
  FROM features f, normal s WHERE dataset <> 'baseline'
), ranked AS (
  SELECT *, greatest(abs(z_conn_count), abs(z_unique_dest_ips), abs(z_total_orig_bytes), abs(z_total_resp_bytes), abs(z_avg_dns_entropy), abs(z_rare_port_count)) AS most FROM scores
)
SELECT dataset, ip, sqrt(z_conn_count * z_conn_count + z_unique_dest_ips * z_unique_dest_ips + z_total_orig_bytes * z_total_orig_bytes + z_total_resp_bytes * z_total_resp_bytes + z_avg_dns_entropy * z_avg_dns_entropy + z_rare_port_count * z_rare_port_count) AS deviation,
  CASE
    WHEN abs(z_conn_count) = most THEN 'conn_count'
    WHEN abs(z_unique_dest_ips) = most THEN 'unique_dest_ips'
    WHEN abs(z_total_orig_bytes) = most THEN 'total_orig_bytes'
    WHEN abs(z_total_resp_bytes) = most THEN 'total_resp_bytes'
    WHEN abs(z_avg_dns_entropy) = most THEN 'avg_dns_entropy'
    WHEN abs(z_rare_port_count) = most THEN 'rare_port_count'
  END AS top_feature,
  ip IN (SELECT ip FROM features WHERE dataset = 'baseline') AS in_baseline
FROM ranked
