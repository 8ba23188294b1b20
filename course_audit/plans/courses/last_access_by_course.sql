SELECT crsmain_pk1 AS course_pk1, max(last_access_date) AS last_access
FROM course_users
GROUP BY crsmain_pk1
HAVING count(last_access_date) > 0
