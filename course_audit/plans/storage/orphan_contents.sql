-- uses: orphaned_entries
WITH RECURSIVE walk AS (
  SELECT file_id, file_id AS orphan_id, 0 AS depth, [file_id] AS visited FROM orphaned_entries
  UNION
  SELECT child.file_id, orphan_id, depth + 1, list_append(visited, child.file_id)
  FROM walk JOIN xyf_urls AS child ON child.parent_id = walk.file_id
  WHERE NOT list_contains(visited, child.file_id)
),
nearest AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY depth, orphan_id) = 1
)
SELECT
  file_id,
  orphan_id,
  depth,
  file_size,
  depth > 0 AND file_id IN (
    SELECT file_id FROM xyf_urls WHERE file_id IS NOT NULL AND parent_id NOT IN (SELECT file_id FROM nearest)
  ) AS filed_elsewhere
FROM nearest LEFT JOIN xyf_files USING (file_id)
