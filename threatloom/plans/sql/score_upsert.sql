-- Score writes applied in time order: newest non-NULL value per field.
SELECT sha256,
       arg_max(malware_prob, ("timestamp", malware_prob)) FILTER (WHERE malware_prob IS NOT NULL) AS malware_prob,
       arg_max(shap_explanations, ("timestamp", shap_explanations)) FILTER (WHERE shap_explanations IS NOT NULL) AS shap_explanations,
       arg_max(model_version, ("timestamp", model_version)) FILTER (WHERE model_version IS NOT NULL) AS model_version,
       max("timestamp") AS "timestamp", count(*) AS writes
FROM score_writes GROUP BY sha256
