-- uses: item_links
SELECT *, try_cast(regexp_extract(url, 'xid-([0-9]{1,18})_', 1) AS BIGINT) AS file_id
FROM item_links
WHERE rule = 'managed_file' AND file_id IS NOT NULL
