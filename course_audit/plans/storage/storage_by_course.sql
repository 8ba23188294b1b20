-- uses: course_folder_paths, live_files
WITH held AS (
  SELECT course_folder, area, file_id FROM course_folder_paths
  UNION
  SELECT course_folder, 'either', file_id FROM course_folder_paths
)
SELECT
  pk1 AS course_pk1,
  course_id,
  count(*) FILTER (area = 'content') AS content_files,
  coalesce(sum(file_size) FILTER (area = 'content'), 0)::BIGINT AS content_bytes,
  count(*) FILTER (area = 'uploads') AS internal_files,
  coalesce(sum(file_size) FILTER (area = 'uploads'), 0)::BIGINT AS internal_bytes,
  coalesce(sum(file_size) FILTER (area = 'either'), 0)::BIGINT AS total_bytes
FROM course_main LEFT JOIN (held JOIN live_files USING (file_id)) ON course_folder = course_id
GROUP BY ALL
