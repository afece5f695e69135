-- Host features per five-minute window of the row's own time.
-- include: _host_rows.sql
, timed AS (
  SELECT *, CAST(round(ts * 1000000) AS BIGINT) AS us FROM flagged
)
SELECT ip, make_timestamp(us - (us % 300000000)) AS time_window_start,
       make_timestamp(us - (us % 300000000) + 300000000) AS time_window_end,
       count(*) AS conn_count, count(DISTINCT dst) AS unique_dest_ips,
       CAST(coalesce(sum(orig_bytes), 0) AS DOUBLE) AS total_orig_bytes,
       CAST(coalesce(sum(resp_bytes), 0) AS DOUBLE) AS total_resp_bytes,
       coalesce(avg(CASE WHEN is_dns THEN dns_entropy END), 0.0) AS avg_dns_entropy,
       count(*) FILTER (WHERE rare_port) AS rare_port_count,
       CAST(CASE WHEN 2 * sum(label) >= count(*) THEN 1 ELSE 0 END AS INTEGER) AS label
FROM timed GROUP BY ip, us - (us % 300000000)
