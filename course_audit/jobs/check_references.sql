-- A foreign key with no rows to check has a row of zeros, which is not stated here.
WITH checked (table_name, column_name, value, found) AS (
  SELECT 'course_users', 'crsmain_pk1', crsmain_pk1, crsmain_pk1 IN (SELECT pk1 FROM course_main)
  FROM course_users
  UNION ALL
  SELECT 'course_contents', 'crsmain_pk1', crsmain_pk1, crsmain_pk1 IN (SELECT pk1 FROM course_main)
  FROM course_contents
  UNION ALL
  SELECT 'course_assessment', 'crsmain_pk1', crsmain_pk1, crsmain_pk1 IN (SELECT pk1 FROM course_main)
  FROM course_assessment
  UNION ALL
  SELECT 'domain_course_coll', 'course_main_pk1', course_main_pk1, course_main_pk1 IN (SELECT pk1 FROM course_main)
  FROM domain_course_coll
  UNION ALL
  SELECT 'course_users', 'users_pk1', users_pk1, users_pk1 IN (SELECT pk1 FROM lms_users)
  FROM course_users
  UNION ALL
  SELECT 'content_link', 'course_contents_pk1', course_contents_pk1,
    course_contents_pk1 IN (SELECT pk1 FROM course_contents)
  FROM content_link
  UNION ALL
  SELECT 'course_contents_files', 'course_contents_pk1', course_contents_pk1,
    course_contents_pk1 IN (SELECT pk1 FROM course_contents)
  FROM course_contents_files
  UNION ALL
  SELECT 'course_contents_files', 'files_pk1', files_pk1, files_pk1 IN (SELECT pk1 FROM attached_files)
  FROM course_contents_files
  UNION ALL
  SELECT 'xyf_urls', 'file_id', file_id, file_id IN (SELECT file_id FROM xyf_files)
  FROM xyf_urls
  UNION ALL
  SELECT 'content_link', 'link_source_pk1', link_source_pk1, link_source_pk1 IN (SELECT pk1 FROM course_assessment)
  FROM content_link
  WHERE link_source_table = 'COURSE_ASSESSMENT'
)
SELECT
  table_name,
  column_name,
  count(*) AS checked_rows,
  count(*) - count(value) AS null_rows,
  count(value) FILTER (NOT found) AS dangling_rows,
  count(DISTINCT value) FILTER (NOT found) AS dangling_keys
FROM checked
GROUP BY ALL
