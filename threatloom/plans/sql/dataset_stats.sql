-- Record counts by log type and capture, plus an 'all' row.
WITH rows AS (
  SELECT 'conn' AS logtype, dataset FROM conn_log
  UNION ALL SELECT 'http', dataset FROM http_log
  UNION ALL SELECT 'dns', dataset FROM dns_log
  UNION ALL SELECT 'files', dataset FROM files_log
),
per AS (
  SELECT logtype, count(*) AS total,
         count(*) FILTER (WHERE dataset = 'malicious') AS malicious,
         count(*) FILTER (WHERE dataset = 'baseline') AS baseline,
         count(*) FILTER (WHERE dataset = 'filetransfer') AS filetransfer,
         count(*) FILTER (WHERE dataset IS NULL OR dataset NOT IN ('malicious', 'baseline', 'filetransfer')) AS other
  FROM rows GROUP BY logtype
)
SELECT * FROM per
UNION ALL
SELECT 'all', CAST(sum(total) AS BIGINT), CAST(sum(malicious) AS BIGINT), CAST(sum(baseline) AS BIGINT),
       CAST(sum(filetransfer) AS BIGINT), CAST(sum(other) AS BIGINT) FROM per
