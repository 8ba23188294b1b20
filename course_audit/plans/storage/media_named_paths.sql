-- uses: paths_by_name_kind
SELECT file_id, parent_id, file_name, full_path
FROM paths_by_name_kind
WHERE is_media
