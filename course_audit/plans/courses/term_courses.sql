SELECT pk1 AS course_pk1, course_id, course_name, dtcreated AS date_created
FROM course_main
WHERE course_id LIKE '1157-UNI00-%'
