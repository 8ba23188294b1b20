-- uses: course_staleness, placements, flagged_items, deployed_html_files, oversized_paths
SELECT *, stale OR forced_tests + hardlink_items + html_files + large_files > 0 AS has_findings
FROM (
  SELECT
    *,
    (SELECT count(DISTINCT test_pk1) FROM placements WHERE course_pk1 = course.course_pk1 AND forced) AS forced_tests,
    (SELECT count(*) FROM flagged_items WHERE course_pk1 = course.course_pk1) AS hardlink_items,
    (
      SELECT count(DISTINCT file_pk1)
      FROM deployed_html_files
      WHERE course_pk1 = course.course_pk1 AND kind = 'reported'
    ) AS html_files,
    (
      SELECT count(DISTINCT full_path)
      FROM oversized_paths
      WHERE full_path LIKE '/courses/%/%' AND split_part(full_path, '/', 3) = course.course_id
    ) AS large_files
  FROM course_staleness AS course
)
