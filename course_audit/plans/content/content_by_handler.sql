-- uses: teaching_assignments
SELECT DISTINCT user_id, email, course_id, title
FROM course_contents JOIN teaching_assignments ON course_pk1 = crsmain_pk1
WHERE cnthndlr_handle = 'resource/x-bbgs-nbc-contentintegration'
ORDER BY user_id NULLS LAST, course_id NULLS LAST
