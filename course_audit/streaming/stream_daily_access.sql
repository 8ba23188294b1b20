-- uses: course_terms
SELECT
  last_access_date::DATE AS access_date,
  coalesce(term, 'none') AS term,
  count(DISTINCT (crsmain_pk1, users_pk1)) AS enrolment_count
FROM course_users LEFT JOIN course_terms ON course_pk1 = crsmain_pk1
WHERE crsmain_pk1 IS NOT NULL AND users_pk1 IS NOT NULL AND last_access_date IS NOT NULL
GROUP BY ALL
