-- uses: last_access_by_course, course_staleness
SELECT course_pk1, course_id, last_access, stale
FROM last_access_by_course JOIN course_staleness USING (course_pk1)
