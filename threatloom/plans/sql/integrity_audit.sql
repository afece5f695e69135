-- Ten consistency checks with their counts of distinct offenders.
WITH carved AS (
  SELECT path, sha256(content) AS sha256, regexp_extract(path, '-([^-/]+)$', 1) AS fuid FROM extracted_files
),
conn_uids AS (SELECT DISTINCT uid FROM conn_log WHERE uid IS NOT NULL)
SELECT 'null_source_rows' AS check_name,
       (SELECT count(*) FROM (SELECT id_orig_h FROM conn_log UNION ALL SELECT id_orig_h FROM http_log
                              UNION ALL SELECT id_orig_h FROM dns_log) WHERE id_orig_h IS NULL) AS violations
UNION ALL SELECT 'files_bad_sha256', (SELECT count(DISTINCT sha256) FROM files_log
  WHERE sha256 IS NOT NULL AND NOT regexp_full_match(sha256, '[0-9a-f]{64}'))
UNION ALL SELECT 'intel_bad_sha256', (SELECT count(DISTINCT sha256) FROM intel_feed
  WHERE sha256 IS NOT NULL AND NOT regexp_full_match(sha256, '[0-9a-f]{64}'))
UNION ALL SELECT 'extracted_hash_mismatch', (SELECT count(DISTINCT c.path) FROM carved c JOIN files_log f ON c.fuid = f.fuid
  WHERE f.sha256 IS NOT NULL AND f.sha256 <> c.sha256)
UNION ALL SELECT 'extracted_without_transfer', (SELECT count(DISTINCT path) FROM carved c
  WHERE NOT EXISTS (SELECT 1 FROM files_log f WHERE f.fuid = c.fuid))
UNION ALL SELECT 'transfer_without_connection', (SELECT count(DISTINCT fuid) FROM files_log f
  WHERE uid IS NOT NULL AND uid NOT IN (SELECT uid FROM conn_uids))
UNION ALL SELECT 'http_without_connection', (SELECT count(DISTINCT uid) FROM http_log
  WHERE uid IS NOT NULL AND uid NOT IN (SELECT uid FROM conn_uids))
UNION ALL SELECT 'scored_hosts_missing', (SELECT count(DISTINCT ip) FROM network_anomalies
  WHERE ip NOT IN (SELECT id_orig_h FROM conn_log WHERE id_orig_h IS NOT NULL))
UNION ALL SELECT 'scores_unseen', (SELECT count(DISTINCT sha256) FROM score_writes
  WHERE sha256 NOT IN (SELECT sha256 FROM files_log WHERE sha256 IS NOT NULL))
UNION ALL SELECT 'file_before_connection', (SELECT count(DISTINCT f.fuid) FROM files_log f
  JOIN (SELECT uid, min(ts) AS ts FROM conn_log GROUP BY uid) c ON f.uid = c.uid WHERE f.ts < c.ts)
