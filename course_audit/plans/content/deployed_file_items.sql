SELECT pk1 AS item_pk1, crsmain_pk1 AS course_pk1, title
FROM course_contents
WHERE available_ind = 'Y' AND cnthndlr_handle = 'resource/x-bb-file'
