-- Entropy and usage of each distinct DNS query name.
SELECT query,
       CASE WHEN length(query) = 0 THEN 0.0 ELSE (SELECT -sum(p * log2(p)) FROM (
         SELECT count(*) / length(query) AS p FROM unnest(string_split(query, '')) AS t(c) GROUP BY c)) END AS entropy,
       lookups, hosts, nxdomain
FROM (SELECT query, count(*) AS lookups, count(DISTINCT id_orig_h) AS hosts,
             count(*) FILTER (WHERE rcode_name = 'NXDOMAIN') AS nxdomain
      FROM dns_log WHERE query IS NOT NULL GROUP BY query)
