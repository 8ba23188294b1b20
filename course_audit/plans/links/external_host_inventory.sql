-- uses: item_links
SELECT
  url.regexp_extract('://([^/?#]*)', 1).regexp_replace('(?s)^.*@', '').regexp_replace(':[0-9]+$', '') AS host,
  count(*) AS link_count,
  count(DISTINCT url) AS url_count,
  count(DISTINCT item_pk1) AS item_count,
  count(DISTINCT course_pk1) AS course_count
FROM item_links
WHERE rule = 'external' AND host <> ''
GROUP BY ALL
