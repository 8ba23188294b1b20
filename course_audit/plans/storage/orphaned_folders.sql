-- uses: orphaned_entries
SELECT file_name AS course_id, printf('%.1f', file_size / 1e6)::DOUBLE AS size_mb, full_path AS path
FROM orphaned_entries
ORDER BY file_size DESC NULLS FIRST
