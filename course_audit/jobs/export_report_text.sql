SELECT
  course_contents.pk1 AS item_pk1,
  coalesce(course_id, 'N/A') AS course_id,
  coalesce(course_name, 'N/A') AS course_name,
  coalesce(title, 'N/A') AS title
FROM course_contents LEFT JOIN course_main ON course_main.pk1 = crsmain_pk1
