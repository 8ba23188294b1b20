SELECT pk1 AS user_pk1, user_id, firstname AS first_name, lastname AS last_name, email
FROM lms_users
ORDER BY lastname NULLS LAST, firstname NULLS LAST
