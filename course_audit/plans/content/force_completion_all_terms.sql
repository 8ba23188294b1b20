-- uses: placements, teaching_assignments, reported_users, content_breadcrumbs
SELECT * EXCLUDE (item_pk1)
FROM (
  SELECT DISTINCT
    item_pk1,
    reported_users.user_id AS pi_uid,
    first_name AS pi_first_name,
    last_name AS pi_last_name,
    reported_users.email AS pi_email,
    course_main.course_id,
    course_name,
    title AS test_name,
    breadcrumb AS path_to_test
  FROM placements
  JOIN teaching_assignments USING (course_pk1)
  JOIN reported_users USING (user_pk1)
  JOIN content_breadcrumbs USING (item_pk1)
  JOIN course_main ON pk1 = course_pk1
  WHERE forced AND course_main.course_id IS NOT NULL
)
ORDER BY pi_uid
