-- uses: live_paths
SELECT
  file_name,
  file_size,
  mime_type,
  count(*) AS copies,
  min(file_id) AS first_file_id,
  (sum(file_size) - file_size)::BIGINT AS spare_bytes
FROM (SELECT DISTINCT file_id, file_name, file_size, mime_type FROM live_paths WHERE full_path LIKE '/courses/%')
WHERE file_name IS NOT NULL AND file_size > 0
GROUP BY file_name, file_size, mime_type
HAVING copies >= 2
