-- uses: oversized_paths
SELECT DISTINCT file_id, full_path, file_size, mime_type
FROM oversized_paths
