-- Transfers with sender, receiver, hash, size and carved path.
WITH f AS (SELECT DISTINCT * FROM files_log),
c AS (
  SELECT regexp_extract(path, '-([^-/]+)$', 1) AS fuid, min(path) AS file_path,
         arg_min(octet_length(content), path) AS carved_size
  FROM extracted_files GROUP BY 1
),
s AS (SELECT f.*, unnest(CASE WHEN len(tx_hosts) > 0 THEN tx_hosts ELSE [NULL] END) AS src_ip FROM f),
sd AS (SELECT s.*, unnest(CASE WHEN len(rx_hosts) > 0 THEN rx_hosts ELSE [NULL] END) AS dst_ip FROM s)
SELECT sd.fuid, src_ip, dst_ip, sha256, mime_type, CAST(coalesce(c.carved_size, total_bytes) AS BIGINT) AS size,
       ts AS "timestamp", c.file_path, uid AS zeek_session
FROM sd LEFT JOIN c ON sd.fuid = c.fuid
