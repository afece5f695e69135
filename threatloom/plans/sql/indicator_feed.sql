-- Indicators that delivered malicious files, with their victims and their other transfers.
WITH latest AS (
  SELECT sha256, arg_max(malware_prob, ("timestamp", malware_prob)) AS prob FROM score_writes WHERE malware_prob IS NOT NULL GROUP BY sha256
), bad AS (
  SELECT sha256 FROM latest WHERE prob > 0.5 AND NOT isnan(prob)
  UNION SELECT lower(trim(sha256)) FROM intel_feed WHERE known_malicious
), transfers AS (
  SELECT fuid, any_value(uid) AS uid, any_value(sha256) AS sha256, any_value(ts) AS ts, any_value(tx_hosts) AS tx_hosts,
    any_value(rx_hosts) AS rx_hosts FROM files_log GROUP BY fuid
), requests AS (
  SELECT uid, regexp_replace(lower(host), '[.]$', '') AS domain, uri FROM http_log WHERE host IS NOT NULL
), found AS (
  SELECT 'sha256' AS kind, sha256 AS value, fuid FROM transfers
  UNION SELECT 'ip', unnest(tx_hosts), fuid FROM transfers
  UNION SELECT 'domain', domain, fuid FROM transfers JOIN requests USING (uid) WHERE domain <> ''
  UNION SELECT 'url', domain || uri, fuid FROM transfers JOIN requests USING (uid) WHERE domain <> ''
), judged AS (
  SELECT kind, value, t.*, coalesce(t.sha256 IN (SELECT sha256 FROM bad WHERE sha256 IS NOT NULL), FALSE) AS is_bad
  FROM found JOIN transfers t USING (fuid) WHERE value IS NOT NULL
), victims AS (
  SELECT kind, value, count(DISTINCT victim) AS n FROM (SELECT kind, value, unnest(rx_hosts) AS victim FROM judged WHERE is_bad) GROUP BY ALL
)
SELECT kind, value, count(*) FILTER (is_bad) AS deliveries, count(DISTINCT sha256) FILTER (is_bad) AS malicious_files,
  coalesce(any_value(n), 0) AS victims, min(ts) FILTER (is_bad) AS first_seen, max(ts) FILTER (is_bad) AS last_seen,
  count(*) FILTER (NOT is_bad) AS other_transfers
FROM judged LEFT JOIN victims USING (kind, value) GROUP BY kind, value HAVING bool_or(is_bad)
