SELECT
  pk1 AS course_pk1,
  course_id,
  CASE WHEN regexp_matches(course_id, '^1[0-9]{2}[1478]-UNI00-') THEN left(course_id, 4) END AS term,
  CASE WHEN term IS NOT NULL THEN split_part(course_id, '-', 3) END AS subject,
  CASE
    WHEN course_id LIKE '%.UNI-SIS' THEN 'credit'
    WHEN course_id LIKE '%.CONTENT' THEN 'master'
    WHEN course_id LIKE '%.ZERO-CREDIT' THEN 'zero_credit'
    ELSE 'other'
  END AS kind,
  coalesce(term IS NULL AND regexp_matches(course_id, '-[Uu][Nn][Ii]00-'), false) AS suspect,
  count(course_id) OVER (PARTITION BY course_id) AS id_uses
FROM course_main
