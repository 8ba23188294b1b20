-- uses: course_folder_paths, live_files
SELECT
  course_folder,
  (row_number() OVER (PARTITION BY course_folder ORDER BY file_size DESC, file_id))::INTEGER AS size_rank,
  file_id,
  file_size,
  min(full_path) AS full_path
FROM course_folder_paths JOIN live_files USING (file_id)
WHERE area = 'content' AND file_size IS NOT NULL
GROUP BY course_folder, file_id, file_size
QUALIFY size_rank <= 5
