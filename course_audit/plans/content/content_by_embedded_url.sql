-- uses: items_mentioning, teaching_assignments
SELECT DISTINCT user_id, email, course_id, title
FROM items_mentioning JOIN teaching_assignments USING (course_pk1)
WHERE course_id LIKE '1157-UNI00-%'
ORDER BY course_id, title NULLS LAST
