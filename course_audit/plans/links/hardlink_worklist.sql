-- uses: item_links, term_courses, content_breadcrumbs
SELECT item_pk1, url, course_id, title, breadcrumb, rule, count(*) AS occurrences
FROM item_links
JOIN term_courses USING (course_pk1)
JOIN content_breadcrumbs USING (item_pk1)
WHERE flagged
GROUP BY ALL
