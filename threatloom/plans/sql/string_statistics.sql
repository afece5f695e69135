-- Printable-string count and mean length per distinct carved content.
WITH d AS (SELECT sha256(content) AS sha256, any_value(hex(content)) AS hx, any_value(octet_length(content)) AS size
           FROM extracted_files GROUP BY 1),
b AS (
  SELECT sha256, i, CAST(('0x' || substr(hx, 2 * i + 1, 2)) AS INTEGER) AS v FROM d, range(d.size) AS t(i)
),
f AS (SELECT sha256, i, (v BETWEEN 32 AND 126) AS pr FROM b),
g AS (SELECT sha256, i, pr, i - row_number() OVER (PARTITION BY sha256, pr ORDER BY i) AS grp FROM f),
runs AS (SELECT sha256, count(*) AS len FROM g WHERE pr GROUP BY sha256, grp HAVING count(*) >= 5)
SELECT d.sha256, count(r.len) AS num_strings,
       CASE WHEN count(r.len) > 0 THEN sum(r.len) / count(r.len) ELSE 0.0 END AS avg_string_length
FROM d LEFT JOIN runs r ON d.sha256 = r.sha256 GROUP BY d.sha256
