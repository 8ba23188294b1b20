-- uses: storage_by_course, course_catalog
WITH observations AS (
  SELECT subject, term::INTEGER % 10 AS season, 1900 + term::INTEGER // 10 AS term_year, sum(content_bytes) AS bytes
  FROM storage_by_course JOIN course_catalog USING (course_pk1)
  WHERE term IS NOT NULL
  GROUP BY ALL
),
-- The normal equations, solved by Cramer's rule.
solved AS (
  SELECT
    subject,
    season,
    count(*)::INTEGER AS term_count,
    max(term_year) + 1 AS forecast_year,
    count(*) * sum(term_year * term_year) - sum(term_year) * sum(term_year) AS determinant,
    count(*) * sum(term_year * bytes) - sum(term_year) * sum(bytes) AS for_slope,
    sum(term_year * term_year) * sum(bytes) - sum(term_year) * sum(term_year * bytes) AS for_intercept
  FROM observations
  GROUP BY subject, season
  HAVING count(*) >= 2
)
SELECT
  subject,
  season,
  term_count,
  for_slope / determinant AS bytes_per_year,
  forecast_year,
  greatest(0, (for_intercept + for_slope * forecast_year) / determinant) AS forecast_bytes
FROM solved
