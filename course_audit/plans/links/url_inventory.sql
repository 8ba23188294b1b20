-- uses: classify_links
SELECT url, rule, count(*) AS link_count, min(item_pk1) AS example_item_pk1
FROM classify_links
GROUP BY ALL
