SELECT DISTINCT pk1 AS course_pk1, course_id, course_name, dtcreated AS date_created
FROM course_main
JOIN domain_course_coll ON course_main_pk1 = pk1
JOIN domain_admin USING (domain_pk1)
WHERE system_role = 'ENROLLMENT-MANAGER'
