-- One merged reputation row per network hash.
WITH h AS (SELECT DISTINCT sha256 FROM files_log WHERE sha256 IS NOT NULL),
e AS (SELECT DISTINCT * FROM intel_feed),
m AS (
  SELECT lower(trim(sha256)) AS sha256, count(*) AS entries, bool_or(known_malicious) AS known_malicious,
         list_sort(list_distinct(list(feed))) AS sources,
         min(TRY_CAST(trim(first_seen) AS TIMESTAMP)) AS first_seen
  FROM e WHERE sha256 IS NOT NULL GROUP BY 1
),
tg AS (
  SELECT k, list_sort(list_distinct(list(t))) AS tags FROM (
    SELECT lower(trim(sha256)) AS k, lower(trim(unnest(tags))) AS t FROM e WHERE sha256 IS NOT NULL)
  WHERE t IS NOT NULL AND length(t) > 0 GROUP BY k
)
SELECT h.sha256, coalesce(m.entries, 0) AS entries, m.known_malicious, coalesce(m.known_malicious, FALSE) AS intel_flag,
       coalesce(m.sources, []) AS sources, coalesce(tg.tags, []) AS tags, m.first_seen
FROM h LEFT JOIN m ON h.sha256 = m.sha256 LEFT JOIN tg ON h.sha256 = tg.k
