-- uses: teaching_assignments
SELECT course_id AS "Course", user_id AS "Login", email AS "Address"
FROM teaching_assignments
