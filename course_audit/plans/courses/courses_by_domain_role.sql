-- uses: managed_courses
SELECT DISTINCT course_id, course_name
FROM managed_courses
WHERE ends_with(course_id, '.ZERO-CREDIT')
ORDER BY course_name NULLS LAST
