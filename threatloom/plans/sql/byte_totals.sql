-- Bytes sent and received per source host.
-- include: _host_rows.sql
SELECT ip, CAST(coalesce(sum(orig_bytes), 0) AS DOUBLE) AS total_orig_bytes,
       CAST(coalesce(sum(resp_bytes), 0) AS DOUBLE) AS total_resp_bytes
FROM flagged GROUP BY ip
