-- uses: placements
SELECT
  pk1 AS test_pk1,
  crsmain_pk1 AS course_pk1,
  force_completion_ind IS NOT DISTINCT FROM 'Y' AS forced,
  count(item_pk1) AS placements,
  count(*) FILTER (item_course_pk1 <> crsmain_pk1) AS foreign_placements
FROM course_assessment LEFT JOIN placements ON placements.test_pk1 = pk1
GROUP BY ALL
