-- uses: assessment_items, content_breadcrumbs
SELECT item_pk1, title, breadcrumb
FROM assessment_items JOIN content_breadcrumbs USING (item_pk1)
