-- uses: course_staleness, cross_course_links
WITH RECURSIVE candidates AS (
  SELECT lower(course_id) AS course FROM course_staleness GROUP BY ALL HAVING bool_and(stale)
),
needed (course, hops) USING KEY (course) AS (
  SELECT DISTINCT to_course, 1 FROM cross_course_links ANTI JOIN candidates ON course = from_course
  UNION ALL
  SELECT DISTINCT to_course, hops + 1
  FROM needed JOIN cross_course_links ON from_course = course
  WHERE to_course NOT IN (SELECT course FROM recurring.needed)
)
SELECT course, CASE WHEN hops IS NULL THEN 'delete' ELSE 'keep' END AS decision, hops
FROM candidates LEFT JOIN needed USING (course)
