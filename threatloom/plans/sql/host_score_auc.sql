-- ROC AUC of the latest stored host scores against the hosts' capture labels.
-- include: _latest_hosts.sql
, rows AS (
  SELECT id_orig_h AS ip, CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END AS label FROM conn_log
  UNION ALL SELECT id_orig_h, CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END FROM http_log
  UNION ALL SELECT id_orig_h, CASE WHEN dataset = 'malicious' THEN 1 ELSE 0 END FROM dns_log
),
labels AS (SELECT ip, CASE WHEN 2 * sum(label) >= count(*) THEN 1 ELSE 0 END AS label FROM rows
           WHERE ip IS NOT NULL GROUP BY ip),
j AS (SELECT l.anomaly_score AS s, b.label FROM latest l JOIN labels b ON l.ip = b.ip
      WHERE l.anomaly_score IS NOT NULL AND NOT isnan(l.anomaly_score)),
p AS (SELECT s FROM j WHERE label = 1), n AS (SELECT s FROM j WHERE label = 0),
u AS (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS u FROM p, n)
SELECT CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0
            THEN u / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc,
       (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives
FROM u
