-- Distinct destinations per source host.
-- include: _host_rows.sql
SELECT ip, count(DISTINCT dst) AS unique_dest_ips FROM flagged GROUP BY ip
