-- uses: content_ancestors, display_titles
WITH walks AS (
  SELECT
    content_ancestors.item_pk1,
    arg_max(ancestor_pk1, distance) AS root_pk1,
    max(distance) AS depth,
    string_agg(coalesce(display_title, ''), ' > ' ORDER BY distance DESC) FILTER (distance > 0) AS trail
  FROM content_ancestors JOIN display_titles ON display_titles.item_pk1 = ancestor_pk1
  GROUP BY ALL
),
tops AS (
  SELECT item.pk1 FROM course_contents AS item ANTI JOIN course_contents AS parent ON parent.pk1 = item.parent_pk1
)
SELECT pk1 AS item_pk1, root_pk1, depth, CASE WHEN depth = 0 THEN '' ELSE trail END AS breadcrumb
FROM course_contents
LEFT JOIN (SELECT * FROM walks WHERE root_pk1 IN (SELECT pk1 FROM tops)) ON item_pk1 = pk1
