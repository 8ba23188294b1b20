-- uses: file_hardlinks
SELECT *, to_course IN (SELECT lower(course_id) FROM course_main WHERE course_id IS NOT NULL) AS target_exists
FROM (
  SELECT
    lower(course_id) AS from_course,
    split_part(target_path, '/', 3) AS to_course,
    count(*) AS link_count,
    count(DISTINCT item_pk1) AS item_count
  FROM file_hardlinks JOIN course_main ON pk1 = course_pk1
  WHERE to_course NOT IN ('', from_course)
  GROUP BY ALL
)
