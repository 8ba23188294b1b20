-- uses: course_findings
WITH members AS (
  SELECT domain_pk1, course_main_pk1 AS course_pk1 FROM domain_course_coll
  UNION
  SELECT domain_pk1, NULL FROM domain_admin
)
SELECT
  domain_pk1,
  count(stale) AS course_count,
  count(*) FILTER (has_findings) AS courses_with_findings,
  count(*) FILTER (stale) AS stale_courses,
  coalesce(sum(forced_tests), 0)::BIGINT AS forced_tests,
  coalesce(sum(hardlink_items), 0)::BIGINT AS hardlink_items,
  coalesce(sum(large_files), 0)::BIGINT AS large_files,
  (domain_pk1 IN (SELECT domain_pk1 FROM domain_admin WHERE system_role = 'ENROLLMENT-MANAGER')) IS TRUE AS has_manager
FROM members LEFT JOIN course_findings USING (course_pk1)
WHERE domain_pk1 IS NOT NULL
GROUP BY domain_pk1
