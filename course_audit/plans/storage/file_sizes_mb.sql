SELECT file_id, file_size, mime_type, printf('%.1f', file_size / 1e6)::DOUBLE AS size_mb
FROM xyf_files
