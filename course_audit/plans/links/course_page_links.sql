-- uses: item_links
SELECT
  course_pk1,
  linked_pk1,
  CASE
    WHEN pk1 IS NULL THEN 'deleted_course'
    WHEN pk1 = course_pk1 THEN 'own_course'
    WHEN pk1 != course_pk1 THEN 'other_course'
    ELSE 'existing_course'
  END AS target,
  count(*) AS link_count
FROM (
  SELECT *, try_cast(regexp_extract(url, '[?&]course_id=_([0-9]{1,18})_', 1) AS BIGINT) AS linked_pk1
  FROM item_links
)
LEFT JOIN course_main ON pk1 = linked_pk1
WHERE rule = 'lms_path' AND linked_pk1 IS NOT NULL
GROUP BY ALL
