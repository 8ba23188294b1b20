-- uses: file_hardlinks, live_paths
SELECT *, '@X@EmbeddedFile.requestUrlStub@X@bbcswebdav/xid-' || file_id || '_1' AS managed_url
FROM (
  SELECT
    item_pk1,
    pos,
    target_path,
    CASE count(DISTINCT file_id) WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
    CASE count(DISTINCT file_id) WHEN 1 THEN min(file_id) END AS file_id
  FROM file_hardlinks LEFT JOIN live_paths ON lower(full_path) = target_path
  GROUP BY item_pk1, pos, target_path
)
