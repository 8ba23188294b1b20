-- uses: flagged_items
SELECT pk1 AS item_pk1, link_found AS hardlink
FROM course_contents LEFT JOIN flagged_items ON flagged_items.item_pk1 = pk1
WHERE main_data IS NOT NULL
