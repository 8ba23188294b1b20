SELECT crsmain_pk1 AS course_pk1, users_pk1 AS user_pk1, "role", last_access_date AS last_access
FROM course_users
WHERE last_access_date <= TIMESTAMP '2015-03-02'
