SELECT crsmain_pk1, users_pk1, "role", last_access_date
FROM course_users
