-- The six host features as z-scores over all hosts (sample deviation; constant gives 0).
-- include: _host_rows.sql
, f AS (
  SELECT ip, CAST(count(*) AS DOUBLE) AS x1, CAST(count(DISTINCT dst) AS DOUBLE) AS x2,
         CAST(coalesce(sum(orig_bytes), 0) AS DOUBLE) AS x3, CAST(coalesce(sum(resp_bytes), 0) AS DOUBLE) AS x4,
         coalesce(avg(CASE WHEN is_dns THEN dns_entropy END), 0.0) AS x5,
         CAST(count(*) FILTER (WHERE rare_port) AS DOUBLE) AS x6
  FROM flagged GROUP BY ip
),
s AS (
  SELECT avg(x1) m1, stddev_samp(x1) s1, avg(x2) m2, stddev_samp(x2) s2, avg(x3) m3, stddev_samp(x3) s3,
         avg(x4) m4, stddev_samp(x4) s4, avg(x5) m5, stddev_samp(x5) s5, avg(x6) m6, stddev_samp(x6) s6
  FROM f
)
SELECT ip,
  CASE WHEN s1 > 0 THEN (x1 - m1) / s1 ELSE 0.0 END AS z_conn_count,
  CASE WHEN s2 > 0 THEN (x2 - m2) / s2 ELSE 0.0 END AS z_unique_dest_ips,
  CASE WHEN s3 > 0 THEN (x3 - m3) / s3 ELSE 0.0 END AS z_total_orig_bytes,
  CASE WHEN s4 > 0 THEN (x4 - m4) / s4 ELSE 0.0 END AS z_total_resp_bytes,
  CASE WHEN s5 > 0 THEN (x5 - m5) / s5 ELSE 0.0 END AS z_avg_dns_entropy,
  CASE WHEN s6 > 0 THEN (x6 - m6) / s6 ELSE 0.0 END AS z_rare_port_count
FROM f, s
