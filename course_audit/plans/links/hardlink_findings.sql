-- uses: flagged_items
SELECT
  course_pk1,
  course_id,
  count(*) AS flagged_items,
  min(item_pk1) AS item_pk1,
  arg_min(link_found, item_pk1) AS link_found
FROM flagged_items JOIN course_main ON pk1 = course_pk1
GROUP BY ALL
