-- Size, copies, byte entropy and histogram per distinct carved content.
-- include: _file_features.sql
SELECT sha256, size, copies, entropy, histogram FROM feats
