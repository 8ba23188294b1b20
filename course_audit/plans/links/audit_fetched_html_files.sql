-- uses: judged_document_links
SELECT
  page_id,
  pages.url,
  count(rule) AS link_count,
  count(*) FILTER (flagged) AS flagged_count,
  arg_min(links.url, pos) FILTER (flagged) AS first_hardlink
FROM pages LEFT JOIN judged_document_links AS links ON kind = 'page' AND id = page_id
GROUP BY ALL
