-- Rows per host that hit a rare destination port.
-- include: _host_rows.sql
SELECT ip, count(*) AS rare_port_count FROM flagged WHERE rare_port GROUP BY ip
