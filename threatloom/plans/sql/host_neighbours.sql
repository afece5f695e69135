-- Each source host's fifteen busiest peers.
WITH e AS (
  SELECT id_orig_h AS src_ip, id_resp_h AS dst_ip, count(*) AS connections,
         CAST(coalesce(sum(orig_bytes), 0) + coalesce(sum(resp_bytes), 0) AS BIGINT) AS total_bytes
  FROM conn_log WHERE id_orig_h IS NOT NULL AND id_resp_h IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY src_ip ORDER BY connections DESC, total_bytes DESC, dst_ip) AS rank
  FROM e
)
SELECT src_ip, CAST(rank AS INTEGER) AS rank, dst_ip, connections, total_bytes FROM r WHERE rank <= 15
