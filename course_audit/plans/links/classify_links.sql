-- uses: judged_document_links
SELECT id AS item_pk1, pos, url, rule, flagged
FROM judged_document_links
WHERE kind = 'item' AND url <> ''
