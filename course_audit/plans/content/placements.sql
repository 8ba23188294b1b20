-- uses: assessment_items
SELECT DISTINCT
  pk1 AS test_pk1,
  item_pk1,
  force_completion_ind IS NOT DISTINCT FROM 'Y' AS forced,
  crsmain_pk1 AS course_pk1,
  assessment_items.course_pk1 AS item_course_pk1,
  parent_pk1,
  title
FROM content_link
JOIN course_assessment ON pk1 = link_source_pk1
JOIN assessment_items ON item_pk1 = course_contents_pk1
WHERE link_source_table = 'COURSE_ASSESSMENT'
