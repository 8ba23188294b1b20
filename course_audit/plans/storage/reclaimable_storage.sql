-- uses: course_folder_paths, course_staleness
WITH all_paths AS (
  SELECT file_id, count(*) AS paths FROM xyf_urls GROUP BY file_id
),
in_folders AS (
  SELECT
    file_id,
    count(*) FILTER (course_folder NOT IN (SELECT course_id FROM course_main WHERE course_id IS NOT NULL)) AS orphaned,
    count(*) FILTER (
      course_folder NOT IN (SELECT course_id FROM course_staleness WHERE course_id IS NOT NULL AND NOT stale)
    ) AS unused
  FROM course_folder_paths
  GROUP BY file_id
)
SELECT
  file_id,
  CASE
    WHEN mime_type = 'trash' THEN 'trash'
    WHEN paths IS NULL THEN 'no_path'
    WHEN orphaned = paths THEN 'deleted_course'
    WHEN unused = paths THEN 'stale_course'
  END AS reason,
  file_size
FROM xyf_files LEFT JOIN all_paths USING (file_id) LEFT JOIN in_folders USING (file_id)
WHERE mime_type <> '' AND reason IS NOT NULL
