-- One edge per (source, destination) with connection and byte totals.
SELECT id_orig_h AS src_ip, id_resp_h AS dst_ip, count(*) AS connections,
       CAST(coalesce(sum(orig_bytes), 0) AS BIGINT) AS orig_bytes,
       CAST(coalesce(sum(resp_bytes), 0) AS BIGINT) AS resp_bytes,
       count(*) FILTER (WHERE conn_state IN ('S0', 'REJ', 'RSTOS0', 'RSTRH', 'SH', 'SHR')) AS failed,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM conn_log WHERE id_orig_h IS NOT NULL AND id_resp_h IS NOT NULL
GROUP BY id_orig_h, id_resp_h
