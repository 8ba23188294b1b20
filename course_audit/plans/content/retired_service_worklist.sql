-- uses: items_mentioning, content_ancestors, content_breadcrumbs
WITH uses AS (
  SELECT pk1 AS item_pk1, 'integration' AS service, crsmain_pk1 AS course_pk1, title
  FROM course_contents
  WHERE cnthndlr_handle = 'resource/x-bbgs-nbc-contentintegration'
  UNION ALL
  SELECT item_pk1, 'player', course_pk1, title FROM items_mentioning
),
chains AS (
  SELECT item_pk1, coalesce(list(ancestor_pk1 ORDER BY distance) FILTER (distance > 0), []) AS ancestor_pk1s
  FROM content_ancestors
  GROUP BY item_pk1
)
SELECT
  item_pk1,
  service,
  course_id,
  uses.title,
  ancestor_pk1s,
  breadcrumb,
  CASE WHEN root.pk1 IS NULL THEN 'cycle' WHEN root.parent_pk1 IS NULL THEN 'top' ELSE 'missing_parent' END AS chain_end
FROM uses
JOIN chains USING (item_pk1)
JOIN content_breadcrumbs USING (item_pk1)
LEFT JOIN course_contents AS root ON root.pk1 = root_pk1
LEFT JOIN course_main ON course_main.pk1 = course_pk1
