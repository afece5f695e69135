-- Majority capture label per source host (a tie is malicious).
-- include: _host_rows.sql
SELECT ip, CAST(CASE WHEN 2 * sum(label) >= count(*) THEN 1 ELSE 0 END AS INTEGER) AS label FROM flagged GROUP BY ip
