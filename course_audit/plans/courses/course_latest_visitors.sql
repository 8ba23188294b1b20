-- uses: latest_enrolments
SELECT DISTINCT course_pk1, user_pk1, "role", course_id, last_access, user_id, email
FROM latest_enrolments
JOIN course_main ON course_main.pk1 = course_pk1
LEFT JOIN lms_users ON lms_users.pk1 = user_pk1
