-- uses: content_ancestors
SELECT *
FROM content_ancestors
WHERE item_pk1 IN (SELECT parent_pk1 FROM course_contents)
