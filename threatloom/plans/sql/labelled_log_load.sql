-- Every row of the four sensor logs in one labelled table.
SELECT 'conn' AS logtype, dataset, CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END AS label, ts, uid,
       id_orig_h, id_orig_p, id_resp_h, id_resp_p, CAST(orig_bytes AS DOUBLE) AS orig_bytes,
       CAST(resp_bytes AS DOUBLE) AS resp_bytes, conn_state, CAST(NULL AS VARCHAR) AS query,
       CAST(NULL AS VARCHAR) AS fuid, CAST(NULL AS VARCHAR) AS sha256
FROM conn_log
UNION ALL
SELECT 'http', dataset, CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END, ts, uid, id_orig_h, id_orig_p,
       id_resp_h, id_resp_p, 0.0, 0.0, NULL, NULL, NULL, NULL
FROM http_log
UNION ALL
SELECT 'dns', dataset, CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END, ts, uid, id_orig_h, id_orig_p,
       id_resp_h, id_resp_p, 0.0, 0.0, NULL, query, NULL, NULL
FROM dns_log
UNION ALL
SELECT 'files', dataset, CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END, ts, uid, NULL, NULL, NULL, NULL,
       0.0, 0.0, NULL, NULL, fuid, sha256
FROM files_log
