-- uses: live_paths
WITH filed AS (
  SELECT
    *,
    coalesce(nullif(regexp_extract(full_path, '^/courses/(1[0-9]{2}[1478])-UNI00-', 1), ''), 'none') AS term
  FROM live_paths
  WHERE starts_with(full_path, '/courses/')
)
SELECT term, mime_type, count(*) AS file_count, coalesce(sum(file_size), 0)::BIGINT AS total_bytes
FROM (SELECT term, mime_type, file_size FROM filed GROUP BY file_id, file_size, CUBE (term, mime_type))
GROUP BY ALL
