-- uses: items_mentioning, course_members, course_folder_paths
WITH uses AS (
  SELECT crsmain_pk1 AS course_pk1, 'integration' AS service, count(*) AS use_count
  FROM course_contents
  WHERE cnthndlr_handle = 'resource/x-bbgs-nbc-contentintegration'
  GROUP BY crsmain_pk1
  UNION ALL
  SELECT course_pk1, 'player', count(*)
  FROM items_mentioning
  GROUP BY course_pk1
  UNION ALL
  SELECT pk1, 'reserves', count(DISTINCT full_path)
  FROM course_folder_paths JOIN course_main ON course_id = course_folder
  WHERE area = 'content' AND regexp_full_match(file_name, '(DVD|VT|T)[0-9]{2,5}_(.+)\.html')
  GROUP BY pk1
)
SELECT course_pk1, service, course_id, use_count, count(user_pk1) AS student_count
FROM uses
JOIN course_main ON pk1 = course_pk1
LEFT JOIN course_members USING (course_pk1)
GROUP BY ALL
