-- uses: course_terms
WITH items AS (
  SELECT pk1, term FROM course_contents LEFT JOIN course_terms ON course_pk1 = crsmain_pk1
),
attached AS (
  SELECT files_pk1, coalesce(term, 'none') AS term
  FROM course_contents_files LEFT JOIN items ON pk1 = course_contents_pk1
),
paths AS (
  SELECT file_id, nullif(regexp_extract(full_path, '^(?:/internal)?/courses/(1[0-9]{2}[1478])-UNI00-', 1), '') AS term
  FROM xyf_urls
),
assigned(table_name, term) AS (
  SELECT 'course_main', term FROM course_terms
  UNION ALL SELECT 'lms_users', 'all' FROM lms_users
  UNION ALL SELECT 'course_users', term FROM course_users LEFT JOIN course_terms ON course_pk1 = crsmain_pk1
  UNION ALL SELECT 'course_contents', term FROM items
  UNION ALL SELECT 'course_assessment', term FROM course_assessment LEFT JOIN course_terms ON course_pk1 = crsmain_pk1
  UNION ALL SELECT 'content_link', term FROM content_link LEFT JOIN items ON pk1 = course_contents_pk1
  UNION ALL SELECT 'attached_files', term FROM attached_files LEFT JOIN (SELECT DISTINCT * FROM attached) ON files_pk1 = pk1
  UNION ALL SELECT 'course_contents_files', term FROM attached
  UNION ALL SELECT 'xyf_urls', term FROM paths
  UNION ALL SELECT 'xyf_files', term FROM xyf_files LEFT JOIN (SELECT DISTINCT * FROM paths) USING (file_id)
  UNION ALL SELECT 'domain_course_coll', term FROM domain_course_coll LEFT JOIN course_terms ON course_pk1 = course_main_pk1
  UNION ALL SELECT 'domain_admin', 'all' FROM domain_admin
)
SELECT table_name, coalesce(term, 'none') AS term, count(*) AS row_count FROM assigned GROUP BY ALL
