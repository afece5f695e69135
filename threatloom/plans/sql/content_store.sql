-- One stored blob per distinct carved content.
SELECT sha256(content) AS sha256, sha256(content) || '.bin' AS blob_name, any_value(octet_length(content)) AS size,
       count(*) AS copies, min(path) AS first_path, any_value(content) AS content
FROM extracted_files GROUP BY sha256(content)
