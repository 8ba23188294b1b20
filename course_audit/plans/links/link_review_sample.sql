-- uses: url_inventory
SELECT
  rule,
  (row_number() OVER (PARTITION BY rule ORDER BY sha256(url)))::INTEGER AS sample_rank,
  url,
  link_count,
  example_item_pk1
FROM url_inventory
QUALIFY sample_rank <= 50
