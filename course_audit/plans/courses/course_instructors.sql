SELECT
  course_main.pk1 AS course_pk1,
  course_id,
  count(DISTINCT users_pk1) AS instructor_count,
  list_sort(list_distinct(list(email))) AS emails,
  max(last_access_date) AS last_instructor_access
FROM course_main
LEFT JOIN (course_users JOIN lms_users ON lms_users.pk1 = users_pk1 AND "role" = 'P') ON crsmain_pk1 = course_main.pk1
GROUP BY ALL
