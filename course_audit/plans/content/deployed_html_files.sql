-- uses: deployed_file_items, html_attachments
SELECT DISTINCT item_pk1, file_pk1, course_pk1, course_id, link_name, kind
FROM course_contents_files
JOIN deployed_file_items ON item_pk1 = course_contents_pk1
JOIN html_attachments ON file_pk1 = files_pk1
JOIN course_main ON pk1 = course_pk1
