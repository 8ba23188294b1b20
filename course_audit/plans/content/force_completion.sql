-- uses: force_completion_all_terms
SELECT *
FROM force_completion_all_terms
WHERE course_id LIKE '1157-UNI00-%'
ORDER BY pi_uid
