-- uses: term_courses
SELECT
  coalesce(nullif(regexp_extract(course_id, '^1157-UNI00-([A-Z])', 1), ''), 'other') AS slice,
  count(DISTINCT course_pk1) AS course_count,
  count(*) AS item_count,
  sum(coalesce(strlen(main_data), 0))::BIGINT AS body_bytes
FROM course_contents JOIN term_courses ON course_pk1 = crsmain_pk1
GROUP BY ALL
