-- uses: judged_document_links
SELECT
  pk1 AS item_pk1,
  pos,
  crsmain_pk1 AS course_pk1,
  url_decode(nullif(regexp_extract(spelling, '[?&]url=([^&#\s]+)', 1, 'i'), '')) AS target
FROM judged_document_links JOIN course_contents ON kind = 'item' AND pk1 = id
WHERE rule = 'mail_redirect'
