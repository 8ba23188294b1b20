-- uses: classify_links
SELECT classify_links.*, crsmain_pk1 AS course_pk1, title
FROM classify_links JOIN course_contents ON pk1 = item_pk1
