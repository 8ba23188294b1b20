-- uses: flagged_items, content_effective_availability, course_members
SELECT *, visible_items * student_count AS exposure
FROM (
  SELECT
    pk1 AS course_pk1,
    course_id,
    count(*) AS flagged_items,
    count(*) FILTER (visible) AS visible_items,
    (SELECT count(*) FROM course_members WHERE course_members.course_pk1 = pk1) AS student_count
  FROM flagged_items
  JOIN content_effective_availability USING (item_pk1)
  JOIN course_main ON pk1 = course_pk1
  GROUP BY pk1, course_id
)
ORDER BY exposure DESC, course_pk1
