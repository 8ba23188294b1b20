-- uses: content_ancestors
WITH on_cycle AS (
  SELECT pk1 FROM course_contents JOIN content_ancestors ON item_pk1 = parent_pk1 AND ancestor_pk1 = pk1
),
defects AS (
  SELECT pk1, 'missing_parent' AS defect
  FROM course_contents
  WHERE parent_pk1 NOT IN (SELECT pk1 FROM course_contents)
  UNION ALL
  SELECT item.pk1, 'other_course'
  FROM course_contents AS item JOIN course_contents AS parent ON parent.pk1 = item.parent_pk1
  WHERE parent.crsmain_pk1 <> item.crsmain_pk1
  UNION ALL
  SELECT item_pk1, CASE WHEN min(distance) = 0 THEN 'on_cycle' ELSE 'below_cycle' END
  FROM content_ancestors JOIN on_cycle ON pk1 = ancestor_pk1
  GROUP BY item_pk1
)
SELECT pk1 AS item_pk1, defect, parent_pk1, crsmain_pk1 AS course_pk1
FROM defects JOIN course_contents USING (pk1)
