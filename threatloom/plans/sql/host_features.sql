-- Six behavioural features and the majority label per source host.
-- include: _host_rows.sql
SELECT ip, count(*) AS conn_count, count(DISTINCT dst) AS unique_dest_ips,
       CAST(coalesce(sum(orig_bytes), 0) AS DOUBLE) AS total_orig_bytes,
       CAST(coalesce(sum(resp_bytes), 0) AS DOUBLE) AS total_resp_bytes,
       coalesce(avg(CASE WHEN is_dns THEN dns_entropy END), 0.0) AS avg_dns_entropy,
       count(*) FILTER (WHERE rare_port) AS rare_port_count,
       CAST(CASE WHEN 2 * sum(label) >= count(*) THEN 1 ELSE 0 END AS INTEGER) AS label
FROM flagged GROUP BY ip
