-- uses: sources/artifact_index
SELECT * EXCLUDE (modified_at) REPLACE (coalesce(size_bytes, 0) AS size_bytes) FROM artifact_index
