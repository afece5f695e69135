-- Mean DNS query-name entropy per source host.
-- include: _host_rows.sql
SELECT ip, coalesce(avg(CASE WHEN is_dns THEN dns_entropy END), 0.0) AS avg_dns_entropy FROM flagged GROUP BY ip
