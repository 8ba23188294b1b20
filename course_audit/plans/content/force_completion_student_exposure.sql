-- uses: placements, term_courses, course_members
SELECT user_pk1, user_id, count(DISTINCT course_pk1) AS course_count, count(DISTINCT test_pk1) AS test_count
FROM placements
JOIN term_courses USING (course_pk1)
JOIN course_members USING (course_pk1)
JOIN lms_users ON pk1 = user_pk1
WHERE forced
GROUP BY ALL
