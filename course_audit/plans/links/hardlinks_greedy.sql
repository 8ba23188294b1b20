-- uses: hardlinks_lazy, deployed_html_files
SELECT course_id, link_found FROM hardlinks_lazy
UNION
SELECT course_id, 'HTML FILE'
FROM deployed_html_files
WHERE kind = 'reported' AND regexp_matches(course_id, '^1157-UNI00-[A-Z]')
