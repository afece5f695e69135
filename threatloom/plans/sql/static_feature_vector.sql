-- The 2381-slot float vector per distinct carved content.
-- include: _file_features.sql
SELECT sha256, CAST(list_concat([CAST(size AS DOUBLE), entropy], histogram, list_transform(range(2123), lambda x: 0.0)) AS FLOAT[]) AS features
FROM feats
