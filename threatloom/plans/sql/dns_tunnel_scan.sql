-- Distinct text that each host sends in DNS names under each domain.
WITH named AS (
  SELECT id_orig_h, regexp_replace(lower(query), '\.$', '') AS name, rcode_name
  FROM (SELECT DISTINCT * FROM dns_log) WHERE id_orig_h IS NOT NULL),
split AS (
  SELECT *, array_to_string(string_split(name, '.')[-2:], '.') AS domain FROM named WHERE length(name) > 0),
parts AS (
  SELECT *, CASE WHEN length(name) > length(domain) + 1 THEN left(name, length(name) - length(domain) - 1) ELSE '' END AS prefix
  FROM split),
prefixes AS (
  SELECT id_orig_h, domain, prefix, CASE WHEN prefix = '' THEN 0.0 ELSE (SELECT -sum(p * log2(p)) FROM (
           SELECT count(*) / length(prefix) AS p FROM unnest(string_split(prefix, '')) AS t(c) GROUP BY c)) END AS entropy
  FROM (SELECT DISTINCT id_orig_h, domain, prefix FROM parts)),
texts AS (
  SELECT id_orig_h, domain, CAST(sum(length(prefix)) AS BIGINT) AS prefix_chars, avg(entropy) AS prefix_entropy
  FROM prefixes GROUP BY ALL)
SELECT id_orig_h, domain, count(*) AS queries, count(DISTINCT name) AS names, any_value(prefix_chars) AS prefix_chars,
       CAST(max(length(name)) AS INTEGER) AS longest_name, any_value(prefix_entropy) AS prefix_entropy,
       count(*) FILTER (WHERE rcode_name = 'NXDOMAIN') AS nxdomain
FROM parts JOIN texts USING (id_orig_h, domain) GROUP BY id_orig_h, domain
