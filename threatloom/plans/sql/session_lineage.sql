-- Each transfer traced to its connection, HTTP requests and DNS queries.
WITH t AS (SELECT fuid, any_value(uid) AS uid, any_value(sha256) AS sha256 FROM files_log GROUP BY fuid),
c AS (SELECT uid, arg_min((id_orig_h, id_resp_h, id_resp_p, ts), ts) AS c FROM conn_log GROUP BY uid),
h AS (
  SELECT uid, count(*) AS http_requests,
         list_sort(list_distinct(list(lower(host)) FILTER (WHERE host IS NOT NULL))) AS http_hosts
  FROM (SELECT DISTINCT * FROM http_log) GROUP BY uid
),
d AS (SELECT uid, count(*) AS dns_queries FROM (SELECT DISTINCT * FROM dns_log) GROUP BY uid)
SELECT t.fuid, t.uid, t.sha256, c.c IS NOT NULL AS conn_found, c.c[1] AS id_orig_h, c.c[2] AS id_resp_h,
       c.c[3] AS id_resp_p, c.c[4] AS conn_ts, coalesce(h.http_requests, 0) AS http_requests,
       coalesce(h.http_hosts, []) AS http_hosts, coalesce(d.dns_queries, 0) AS dns_queries
FROM t LEFT JOIN c ON t.uid = c.uid LEFT JOIN h ON t.uid = h.uid LEFT JOIN d ON t.uid = d.uid
