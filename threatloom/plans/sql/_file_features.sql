WITH f AS (
  SELECT sha256(content) AS sha256, octet_length(content) AS size, hex(content) AS hx, path FROM extracted_files
),
d AS (SELECT sha256, any_value(size) AS size, any_value(hx) AS hx, count(*) AS copies FROM f GROUP BY sha256),
counts AS (
  SELECT sha256, CAST(('0x' || substr(hx, 2 * i + 1, 2)) AS INTEGER) AS v, count(*) AS n
  FROM d, range(d.size) AS t(i) GROUP BY 1, 2
),
bins AS (
  SELECT d.sha256, d.size, d.copies, b.v,
         CASE WHEN d.size = 0 THEN 0.0 ELSE coalesce(c.n, 0) / d.size END AS p
  FROM d CROSS JOIN range(256) AS b(v) LEFT JOIN counts c ON c.sha256 = d.sha256 AND c.v = b.v
),
feats AS (
  SELECT sha256, any_value(size) AS size, any_value(copies) AS copies,
         coalesce(-sum(CASE WHEN p > 0 THEN p * log2(p) END), 0.0) AS entropy,
         list(p ORDER BY v) AS histogram
  FROM bins GROUP BY sha256
)
