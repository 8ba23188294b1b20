-- uses: content_ancestors, flagged_items
SELECT
  ancestor_pk1 AS item_pk1,
  count(*) AS descendant_count,
  count(link_found) AS hardlink_items,
  sum(coalesce(strlen(main_data), 0))::BIGINT AS body_bytes,
  max(distance) AS height
FROM content_ancestors
JOIN course_contents ON pk1 = content_ancestors.item_pk1
LEFT JOIN flagged_items ON pk1 = flagged_items.item_pk1
WHERE distance > 0
GROUP BY ancestor_pk1
