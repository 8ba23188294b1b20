-- uses: forced_tests_by_course, teaching_assignments
SELECT
  course_pk1,
  course_main.course_id,
  CASE WHEN count(user_pk1) = 0 THEN 'no_instructor' ELSE 'initial' END AS reason,
  forced_tests AS test_count
FROM forced_tests_by_course
JOIN course_main ON pk1 = course_pk1
LEFT JOIN teaching_assignments USING (course_pk1)
WHERE course_main.course_id IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (regexp_matches(user_id, '^[a-z]')) = 0
