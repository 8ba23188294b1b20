SELECT
  pk1 AS file_pk1,
  link_name,
  CASE
    WHEN regexp_full_match(link_name, '(DVD|VT|T)[0-9]{2,5}_(.+)\.html') THEN 'reserve'
    WHEN regexp_matches(link_name, '(DVD|VT|T)[0-9]{2,5}_(.+).html', 'i') THEN 'hidden'
    ELSE 'reported'
  END AS kind
FROM attached_files
WHERE contains(link_name, '.htm')
