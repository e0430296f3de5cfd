-- SHA-256 digest and size of each delivered file.
SELECT delivery_id, object_name, sha256(content) AS sha256, CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM delivered_files
