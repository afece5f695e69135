-- Log rows per source host over the three feature logs.
-- include: _host_rows.sql
SELECT ip, count(*) AS conn_count FROM flagged GROUP BY ip
