probs AS (
  SELECT sha256, arg_max(malware_prob, ("timestamp", malware_prob)) AS malware_prob
  FROM score_writes WHERE malware_prob IS NOT NULL GROUP BY sha256
)
