-- uses: content_ancestors
SELECT item_pk1, count(pk1) = 0 AS visible, arg_min(pk1, distance) FILTER (pk1 IS NOT NULL) AS hidden_by_pk1
FROM content_ancestors
LEFT JOIN course_contents ON pk1 = ancestor_pk1 AND available_ind IS DISTINCT FROM 'Y'
GROUP BY item_pk1
