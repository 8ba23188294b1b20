-- uses: latest_enrolments, non_credit_courses
SELECT last_access, date_created, course_id, course_name
FROM latest_enrolments JOIN non_credit_courses USING (course_pk1)
WHERE date_created < last_access AND last_access <= TIMESTAMP '2015-03-02'
ORDER BY course_id
