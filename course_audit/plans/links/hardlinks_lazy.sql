-- uses: hardlinks_of_all_terms
SELECT course_id, link_found
FROM hardlinks_of_all_terms
WHERE term = '1157'
