-- Bursts of failed connections per host, with how many hosts and ports each tried.
WITH tried AS (
  SELECT DISTINCT uid, id_orig_h, id_resp_h, id_resp_p, ts FROM conn_log
  WHERE conn_state IN ('S0', 'REJ', 'RSTOS0', 'RSTRH', 'SH', 'SHR') AND id_orig_h IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id_orig_h ORDER BY ts) <= 600 THEN 0 ELSE 1 END AS begins FROM tried
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY id_orig_h ORDER BY ts RANGE UNBOUNDED PRECEDING) AS episode FROM marked
), by_port AS (
  SELECT id_orig_h, episode, id_resp_p, count(DISTINCT id_resp_h) AS n FROM numbered WHERE id_resp_p IS NOT NULL GROUP BY ALL
), by_host AS (
  SELECT id_orig_h, episode, id_resp_h, count(DISTINCT id_resp_p) AS n FROM numbered GROUP BY ALL
)
SELECT id_orig_h, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS attempts, count(DISTINCT id_resp_h) AS targets,
  count(DISTINCT id_resp_p) AS ports,
  coalesce((SELECT max(n) FROM by_port p WHERE p.id_orig_h = e.id_orig_h AND p.episode = e.episode), 0) AS hosts_on_one_port,
  (SELECT max(n) FROM by_host h WHERE h.id_orig_h = e.id_orig_h AND h.episode = e.episode) AS ports_on_one_host
FROM numbered e GROUP BY id_orig_h, episode
