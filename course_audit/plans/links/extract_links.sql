-- uses: html_document_links
SELECT id AS item_pk1, pos, tag, url
FROM html_document_links
WHERE kind = 'item'
