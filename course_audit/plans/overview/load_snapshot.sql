-- Each table's rows become one text cell per column, so that a single aggregate covers them all.
-- An empty table has no cells, so its rows of zeros are not stated here.
WITH records AS (
  SELECT 'course_main' AS table_name, to_json(t) AS record FROM course_main AS t
  UNION ALL SELECT 'lms_users', to_json(t) FROM lms_users AS t
  UNION ALL SELECT 'course_users', to_json(t) FROM course_users AS t
  UNION ALL SELECT 'course_contents', to_json(t) FROM course_contents AS t
  UNION ALL SELECT 'course_assessment', to_json(t) FROM course_assessment AS t
  UNION ALL SELECT 'content_link', to_json(t) FROM content_link AS t
  UNION ALL SELECT 'attached_files', to_json(t) FROM attached_files AS t
  UNION ALL SELECT 'course_contents_files', to_json(t) FROM course_contents_files AS t
  UNION ALL SELECT 'xyf_urls', to_json(t) FROM xyf_urls AS t
  UNION ALL SELECT 'xyf_files', to_json(t) FROM xyf_files AS t
  UNION ALL SELECT 'domain_course_coll', to_json(t) FROM domain_course_coll AS t
  UNION ALL SELECT 'domain_admin', to_json(t) FROM domain_admin AS t
),
cells AS (
  SELECT table_name, column_name, json_extract_string(record, column_name) AS cell
  FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
)
SELECT
  table_name,
  column_name,
  count(*) AS row_count,
  count(*) FILTER (cell IS NULL) AS null_count,
  count(*) FILTER (cell = '') AS empty_count
FROM cells
GROUP BY ALL
