SELECT DISTINCT file_name, full_path
FROM xyf_urls
WHERE starts_with(full_path, '/courses/1157-UNI00-')
  AND regexp_full_match(file_name, '(DVD|VT|T)[0-9]{2,5}_(.+)\.html')
