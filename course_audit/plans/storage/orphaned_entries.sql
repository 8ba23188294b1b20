-- uses: folder_entries
SELECT file_id, file_name, full_path, file_size
FROM folder_entries JOIN xyf_files USING (file_id)
WHERE file_name IS NOT NULL AND file_name NOT IN (SELECT course_id FROM course_main)
