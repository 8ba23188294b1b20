-- uses: oversized_paths, managed_links, file_hardlinks, course_folder_paths
WITH used AS (
  SELECT file_id FROM managed_links
  UNION
  SELECT file_id FROM xyf_urls JOIN file_hardlinks ON target_path = lower(full_path)
  UNION
  SELECT file_id
  FROM course_contents_files
  JOIN course_contents ON course_contents.pk1 = course_contents_pk1
  JOIN attached_files ON attached_files.pk1 = files_pk1
  JOIN course_main ON course_main.pk1 = crsmain_pk1
  JOIN course_folder_paths ON area = 'content' AND course_folder = course_id AND file_name = link_name
)
SELECT file_id, file_size, min(full_path) AS full_path
FROM oversized_paths ANTI JOIN used USING (file_id)
GROUP BY file_id, file_size
