-- uses: course_catalog
SELECT course_pk1, coalesce(term, 'none') AS term
FROM course_catalog
