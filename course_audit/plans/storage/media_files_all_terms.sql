-- uses: oversized_paths
SELECT full_path AS file_path, file_name, printf('%.1f', file_size / 1e6)::DOUBLE AS size_mb, mime_type
FROM oversized_paths
