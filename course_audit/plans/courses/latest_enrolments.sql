SELECT crsmain_pk1 AS course_pk1, users_pk1 AS user_pk1, "role", last_access_date AS last_access
FROM course_users
WHERE crsmain_pk1 IS NOT NULL
QUALIFY last_access_date = max(last_access_date) OVER (PARTITION BY crsmain_pk1)
