SELECT pk1 AS item_pk1, parent_pk1, crsmain_pk1 AS course_pk1, title, cnthndlr_handle AS handler
FROM course_contents
WHERE regexp_full_match(cnthndlr_handle, '(?s)resource/x-bb-asmt-.*-link')
