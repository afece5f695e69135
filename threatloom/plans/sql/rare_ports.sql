-- Ports seen in fewer than five rows of the three feature logs.
WITH rows AS (
  SELECT id_resp_p AS port FROM conn_log
  UNION ALL SELECT id_resp_p FROM http_log
  UNION ALL SELECT id_resp_p FROM dns_log
)
SELECT port AS id_resp_p, count(*) AS row_count FROM rows WHERE port IS NOT NULL
GROUP BY port HAVING count(*) < 5
