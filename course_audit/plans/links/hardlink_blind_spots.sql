-- uses: flagged_items, term_courses, hardlinks_lazy
SELECT
  course_id,
  CASE WHEN regexp_matches(course_id, '^1157-UNI00-[A-Z]') THEN 'no_anchor_text' ELSE 'initial' END AS reason,
  count(*) AS flagged_items,
  arg_min(link_found, item_pk1) AS link_found
FROM flagged_items JOIN term_courses USING (course_pk1)
WHERE course_id NOT IN (SELECT course_id FROM hardlinks_lazy)
GROUP BY ALL
