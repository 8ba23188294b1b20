SELECT DISTINCT crsmain_pk1 AS course_pk1, users_pk1 AS user_pk1
FROM course_users
WHERE "role" = 'S' AND crsmain_pk1 IS NOT NULL AND users_pk1 IS NOT NULL
