-- uses: stale_courses
SELECT 'stale-courses' AS report, 'all' AS term, '2016-03-01_060000' AS run_at, *
FROM stale_courses
