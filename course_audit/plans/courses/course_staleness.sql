-- uses: inactive_courses, non_credit_courses
SELECT
  pk1 AS course_pk1,
  course_id,
  pk1 IN (SELECT course_pk1 FROM inactive_courses INTERSECT SELECT course_pk1 FROM non_credit_courses) AS stale
FROM course_main
