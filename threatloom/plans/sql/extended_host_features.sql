-- Byte means, bytes per connection, failed connections and DNS queries per host.
WITH rows AS (
  SELECT id_orig_h AS ip, TRUE AS is_conn, orig_bytes, resp_bytes, conn_state FROM conn_log
  UNION ALL
  SELECT id_orig_h, FALSE, NULL, NULL, NULL FROM dns_log
)
SELECT ip, count(*) FILTER (WHERE is_conn) AS conn_rows,
       avg(orig_bytes) AS avg_orig_bytes, avg(resp_bytes) AS avg_resp_bytes,
       CASE WHEN count(*) FILTER (WHERE is_conn) > 0
            THEN CAST(coalesce(sum(orig_bytes), 0) + coalesce(sum(resp_bytes), 0) AS DOUBLE)
                 / count(*) FILTER (WHERE is_conn) END AS avg_bytes_per_conn,
       count(*) FILTER (WHERE is_conn AND conn_state IN ('S0', 'REJ', 'RSTOS0', 'RSTRH', 'SH', 'SHR')) AS failed_conns,
       count(*) FILTER (WHERE NOT is_conn) AS dns_queries
FROM rows WHERE ip IS NOT NULL GROUP BY ip
