-- Every known hash with size, entropy, type, latest probability, verdict and explanation.
-- include: _file_features.sql
, logged AS (SELECT lower(trim(sha256)) AS sha256, total_bytes, mime_type FROM files_log WHERE sha256 IS NOT NULL),
writes AS (SELECT lower(trim(sha256)) AS sha256, malware_prob, shap_explanations, "timestamp" FROM score_writes),
snap AS (
  SELECT sha256,
         arg_max(malware_prob, ("timestamp", malware_prob)) FILTER (WHERE malware_prob IS NOT NULL) AS malware_prob,
         arg_max(shap_explanations, ("timestamp", shap_explanations)) FILTER (WHERE shap_explanations IS NOT NULL) AS shap_explanations
  FROM writes GROUP BY sha256
),
keys AS (SELECT sha256 FROM logged UNION SELECT sha256 FROM writes WHERE sha256 IS NOT NULL),
sizes AS (SELECT sha256, max(total_bytes) AS logged_size FROM logged GROUP BY sha256),
mimes AS (
  SELECT sha256, arg_min(mime_type, (-n, mime_type)) AS file_type
  FROM (SELECT sha256, mime_type, count(*) AS n FROM logged WHERE mime_type IS NOT NULL GROUP BY 1, 2) GROUP BY sha256
)
SELECT k.sha256, CAST(coalesce(f.size, s.logged_size) AS BIGINT) AS file_size, f.entropy, m.file_type,
       coalesce(p.malware_prob, 0.0) AS malware_probability,
       CASE WHEN coalesce(p.malware_prob, 0.0) > 0.5 THEN 'Malware'
            WHEN coalesce(p.malware_prob, 0.0) > 0 THEN 'Benign' ELSE 'Suspicious' END AS classification,
       p.shap_explanations
FROM keys k LEFT JOIN feats f ON k.sha256 = f.sha256 LEFT JOIN sizes s ON k.sha256 = s.sha256
LEFT JOIN mimes m ON k.sha256 = m.sha256 LEFT JOIN snap p ON k.sha256 = p.sha256
