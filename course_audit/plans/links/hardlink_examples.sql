-- uses: hardlink_findings
SELECT course_pk1, item_pk1, link_found, title, main_data AS body
FROM hardlink_findings JOIN course_contents ON pk1 = item_pk1
