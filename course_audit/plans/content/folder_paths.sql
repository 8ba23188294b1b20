-- uses: content_breadcrumbs, display_titles
SELECT
  item_pk1,
  root_pk1,
  depth,
  breadcrumb || CASE WHEN depth = 0 THEN '' ELSE ' > ' END || coalesce(display_title, '') AS path
FROM content_breadcrumbs JOIN display_titles USING (item_pk1)
WHERE item_pk1 IN (SELECT parent_pk1 FROM course_contents)
