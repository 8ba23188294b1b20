-- uses: reclaimable_storage, orphan_contents, managed_links, file_hardlinks
WITH RECURSIVE spared(file_id) AS (
  SELECT file_id FROM orphan_contents WHERE filed_elsewhere
  UNION
  SELECT child.file_id FROM spared JOIN xyf_urls AS child ON child.parent_id = spared.file_id
),
candidates AS (
  SELECT file_id FROM reclaimable_storage WHERE reason <> 'stale_course'
  UNION
  (SELECT file_id FROM orphan_contents EXCEPT SELECT file_id FROM spared)
),
used AS (
  SELECT file_id, count(DISTINCT item_pk1) AS using_items
  FROM (
    SELECT file_id, item_pk1, course_pk1 FROM managed_links
    UNION ALL
    SELECT file_id, item_pk1, course_pk1 FROM file_hardlinks JOIN xyf_urls ON lower(full_path) = target_path
  ) JOIN candidates USING (file_id) JOIN course_main ON pk1 = course_pk1
  GROUP BY file_id
),
held(file_id) AS (
  SELECT file_id FROM used
  UNION
  SELECT parent_id FROM held JOIN xyf_urls USING (file_id) WHERE parent_id IS NOT NULL
)
SELECT
  file_id,
  CASE WHEN file_id IN (SELECT file_id FROM held) THEN 'held' ELSE 'purged' END AS action,
  coalesce(using_items, 0) AS using_items,
  CASE
    WHEN file_id IN (SELECT file_id FROM held) OR file_id IN (SELECT parent_id FROM xyf_urls) THEN 0
    ELSE coalesce(file_size, 0)
  END AS freed_bytes
FROM candidates LEFT JOIN used USING (file_id) LEFT JOIN xyf_files USING (file_id)
