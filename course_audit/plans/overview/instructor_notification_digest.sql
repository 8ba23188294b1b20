-- uses: course_findings, teaching_assignments
SELECT
  user_pk1,
  user_id,
  email,
  list(DISTINCT course_id ORDER BY course_id) AS course_ids,
  sum(forced_tests)::BIGINT AS forced_tests,
  sum(hardlink_items)::BIGINT AS hardlink_items,
  sum(large_files)::BIGINT AS large_files
FROM course_findings JOIN teaching_assignments USING (course_pk1, course_id)
WHERE course_id LIKE '1157-UNI00-%' AND forced_tests + hardlink_items + large_files > 0
GROUP BY ALL
