-- uses: last_access_by_course
SELECT course_pk1, course_id, course_name, dtcreated AS date_created, last_access
FROM course_main JOIN last_access_by_course ON course_pk1 = pk1
WHERE dtcreated < last_access AND last_access <= TIMESTAMP '2015-03-02'
