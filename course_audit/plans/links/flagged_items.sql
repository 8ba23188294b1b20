-- uses: item_links
SELECT course_pk1, item_pk1, arg_min(url, pos) AS link_found
FROM item_links
WHERE flagged
GROUP BY ALL
