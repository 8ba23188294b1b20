-- uses: paths_by_name_kind, live_files
SELECT file_id, parent_id, file_name, full_path, file_size, mime_type
FROM paths_by_name_kind JOIN live_files USING (file_id)
WHERE starts_with(full_path, '/courses/') AND file_size > CASE WHEN is_media THEN 1000000 ELSE 50000000 END
