-- uses: item_links
WITH exemptions AS (
  SELECT unnest([
    '/institution/', '/execute/viewdocumentation?', '/wvms-bb-unilms', '/bb-collaborate-unilms',
    '/vtbe-tinymce/tiny_mce', 'webapps/login', 'webapps/portal', 'bbgs-nbc-content-integration-unilms',
    'bb-selfpeer-unilms'
  ]) AS exemption
),
matching AS (
  SELECT
    *,
    rule = 'other'
      AND regexp_matches(url, 'courses|webapps|bbcswebdav|webct|vista')
      AND count(*) OVER (PARTITION BY item_pk1, pos) = 1 AS newly_flagged,
    course_pk1 NOT IN (SELECT course_pk1 FROM item_links WHERE flagged AND course_pk1 IS NOT NULL) AS in_clean_course
  FROM item_links JOIN exemptions ON contains(url, exemption)
)
SELECT
  exemption,
  count(url) AS matching_links,
  count(*) FILTER (newly_flagged) AS newly_flagged_links,
  count(DISTINCT course_pk1) FILTER (newly_flagged AND in_clean_course) AS newly_flagged_courses
FROM exemptions LEFT JOIN matching USING (exemption)
GROUP BY exemption
