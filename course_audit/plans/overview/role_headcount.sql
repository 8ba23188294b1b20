-- uses: term_courses
SELECT "role", count(*) AS enrolment_count, count(DISTINCT users_pk1) AS user_count
FROM course_users JOIN term_courses ON course_pk1 = crsmain_pk1
GROUP BY "role"
