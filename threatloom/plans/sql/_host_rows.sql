WITH rows AS (
  SELECT id_orig_h AS ip, id_resp_h AS dst, id_resp_p AS port, orig_bytes, resp_bytes,
         CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END AS label, FALSE AS is_dns,
         CAST(NULL AS VARCHAR) AS query, ts, dataset
  FROM conn_log
  UNION ALL
  SELECT id_orig_h, id_resp_h, id_resp_p, NULL, NULL, CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END,
         FALSE, NULL, ts, dataset
  FROM http_log
  UNION ALL
  SELECT id_orig_h, id_resp_h, id_resp_p, NULL, NULL, CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END,
         TRUE, query, ts, dataset
  FROM dns_log
),
rare AS (
  SELECT port, count(*) AS row_count FROM rows WHERE port IS NOT NULL GROUP BY port HAVING count(*) < 5
),
flagged AS (
  SELECT r.*, (k.port IS NOT NULL) AS rare_port,
         CASE WHEN r.query IS NULL OR length(r.query) = 0 THEN 0.0
              ELSE (SELECT -sum(p * log2(p)) FROM (
                      SELECT count(*) / length(r.query) AS p
                      FROM unnest(string_split(r.query, '')) AS t(c) GROUP BY c)) END AS dns_entropy
  FROM rows r LEFT JOIN rare k ON r.port = k.port
  WHERE r.ip IS NOT NULL
)
