-- uses: content_ancestors, course_terms, placements
WITH homes AS (
  SELECT pk1, coalesce(term, 'none') AS home_term
  FROM course_contents LEFT JOIN course_terms ON course_pk1 = crsmain_pk1
),
starts AS (
  SELECT home_term AS term, pk1 AS item_pk1 FROM homes
  UNION
  SELECT term, item_pk1 FROM placements JOIN course_terms USING (course_pk1)
)
SELECT term, ancestor_pk1 AS item_pk1, home_term, if(min(distance) = 0, 'test', 'ancestor') AS reason
FROM starts
JOIN content_ancestors USING (item_pk1)
JOIN homes ON pk1 = ancestor_pk1
WHERE term NOT IN ('none', home_term)
GROUP BY term, ancestor_pk1, home_term
