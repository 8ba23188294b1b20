WITH RECURSIVE walk AS (
  SELECT pk1 AS item_pk1, pk1 AS ancestor_pk1, parent_pk1, 0 AS distance, [pk1] AS visited
  FROM course_contents
  UNION ALL
  SELECT item_pk1, above.pk1, above.parent_pk1, distance + 1, list_append(visited, above.pk1)
  FROM walk JOIN course_contents AS above ON above.pk1 = walk.parent_pk1
  WHERE NOT list_contains(visited, above.pk1)
)
SELECT item_pk1, ancestor_pk1, distance
FROM walk
