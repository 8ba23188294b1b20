-- uses: judged_document_links
SELECT spelling, nullif(url, '') AS url, count(*) AS link_count
FROM judged_document_links
WHERE kind = 'item'
GROUP BY ALL
