-- uses: placements, teaching_assignments
SELECT test_pk1, item_pk1, user_pk1, course_id, email, title AS test_name
FROM placements JOIN teaching_assignments USING (course_pk1)
WHERE forced
