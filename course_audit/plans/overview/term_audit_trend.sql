-- uses: course_findings, course_catalog
WITH counts AS (
  SELECT
    term,
    unnest(['forced_tests', 'hardlink_items', 'html_files', 'large_files']) AS audit,
    unnest([forced_tests, hardlink_items, html_files, large_files]) AS findings
  FROM course_findings JOIN course_catalog USING (course_pk1)
  WHERE term IS NOT NULL
)
SELECT *, lag("share") OVER (PARTITION BY audit ORDER BY term) AS previous_share
FROM (
  SELECT
    term,
    audit,
    count(*) AS course_count,
    count(*) FILTER (findings > 0) AS affected_courses,
    sum(findings)::BIGINT AS finding_count,
    affected_courses / course_count AS "share"
  FROM counts
  GROUP BY term, audit
)
