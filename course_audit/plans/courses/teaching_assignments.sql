SELECT DISTINCT crsmain_pk1 AS course_pk1, users_pk1 AS user_pk1, course_id, user_id, email
FROM course_users
JOIN course_main ON course_main.pk1 = crsmain_pk1
JOIN lms_users ON lms_users.pk1 = users_pk1
WHERE "role" = 'P'
