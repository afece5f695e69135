-- Valid JSON lines of the four sensor logs in the labelled log shape.
WITH lines AS (
  SELECT file_name, line_no, regexp_extract(file_name, '(^|/)(conn|http|dns|files)\.log$', 2) AS logtype,
         split_part(file_name, '/', 1) AS dataset,
         CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
  FROM sensor_json_lines
), typed AS (
  SELECT *, json_type(j, '$.ts') AS t, json_type(j, '$."id.orig_p"') AS p, json_type(j, '$."id.resp_p"') AS q,
         json_type(j, '$.orig_bytes') AS o, json_type(j, '$.resp_bytes') AS r
  FROM lines WHERE logtype <> '' AND json_type(j) = 'OBJECT'
)
SELECT file_name, line_no, logtype, dataset, CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END AS label,
       CAST(j->>'$.ts' AS DOUBLE) AS ts,
       make_timestamp(CAST(round(CAST(j->>'$.ts' AS DOUBLE) * 1000000) AS BIGINT)) AS event_time,
       j->>'$.uid' AS uid, j->>'$."id.orig_h"' AS id_orig_h, CAST(j->>'$."id.orig_p"' AS INT) AS id_orig_p,
       j->>'$."id.resp_h"' AS id_resp_h, CAST(j->>'$."id.resp_p"' AS INT) AS id_resp_p,
       CASE WHEN logtype = 'conn' THEN CAST(j->>'$.orig_bytes' AS DOUBLE) ELSE 0.0 END AS orig_bytes,
       CASE WHEN logtype = 'conn' THEN CAST(j->>'$.resp_bytes' AS DOUBLE) ELSE 0.0 END AS resp_bytes,
       j->>'$.conn_state' AS conn_state, j->>'$.query' AS query, j->>'$.fuid' AS fuid, j->>'$.sha256' AS sha256
FROM typed
WHERE coalesce(t, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
  AND coalesce(p, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT') AND coalesce(q, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
  AND coalesce(o, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
  AND coalesce(r, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
