-- uses: course_terms
SELECT domain_pk1, coalesce(term, 'all') AS term, count(DISTINCT users_pk1) AS active_users
FROM course_users
JOIN course_terms ON course_pk1 = crsmain_pk1
JOIN domain_course_coll ON course_main_pk1 = crsmain_pk1
WHERE users_pk1 IS NOT NULL AND last_access_date IS NOT NULL AND domain_pk1 IS NOT NULL
GROUP BY domain_pk1, ROLLUP (course_terms.term)
