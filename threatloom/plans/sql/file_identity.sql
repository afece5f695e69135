-- Path, byte size and SHA-256 of every carved file.
SELECT path, CAST(octet_length(content) AS BIGINT) AS size, sha256(content) AS sha256 FROM extracted_files
