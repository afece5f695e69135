-- Regularity of the connections of each host to each destination and port.
WITH gaps AS (
  SELECT id_orig_h, id_resp_h, id_resp_p, ts, orig_bytes,
         ts - lag(ts) OVER (PARTITION BY id_orig_h, id_resp_h, id_resp_p ORDER BY ts) AS gap
  FROM (SELECT DISTINCT * FROM conn_log) WHERE id_orig_h IS NOT NULL AND ts IS NOT NULL)
SELECT id_orig_h, id_resp_h, id_resp_p, count(*) AS connections, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(gap) AS mean_gap, CASE WHEN avg(gap) > 0 THEN stddev_pop(gap) / avg(gap) END AS gap_cv,
       CAST(coalesce(sum(orig_bytes), 0) AS BIGINT) AS orig_bytes
FROM gaps GROUP BY ALL HAVING count(*) >= 3
