-- uses: course_terms
WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY term) AS courses
  FROM (SELECT course_pk1, term FROM course_terms UNION ALL SELECT course_pk1, 'all' FROM course_terms)
)
SELECT
  term,
  coalesce(cnthndlr_handle, '(none)') AS handler,
  count(*) AS item_count,
  count(*) FILTER (available_ind = 'Y') AS available_count,
  count(DISTINCT course_pk1) AS course_count,
  count(DISTINCT course_pk1) / max(courses) AS course_share
FROM course_contents JOIN members ON course_pk1 = crsmain_pk1
GROUP BY ALL
