-- Network hashes still lacking a score or an intel entry.
WITH h AS (SELECT sha256, count(*) AS transfers FROM files_log WHERE sha256 IS NOT NULL GROUP BY sha256),
j AS (
  SELECT h.sha256, NOT EXISTS (SELECT 1 FROM score_writes s WHERE s.sha256 = h.sha256) AS needs_score,
         NOT EXISTS (SELECT 1 FROM intel_feed i WHERE lower(trim(i.sha256)) = h.sha256) AS needs_intel, transfers
  FROM h
)
SELECT * FROM j WHERE needs_score OR needs_intel
