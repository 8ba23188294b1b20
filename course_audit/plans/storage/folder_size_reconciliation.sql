WITH RECURSIVE entries AS (
  SELECT DISTINCT file_id, parent_id FROM xyf_urls WHERE file_id IS NOT NULL
),
folders AS (
  SELECT file_id AS folder_id FROM entries INTERSECT SELECT parent_id FROM entries
),
below AS (
  SELECT file_id AS leaf_id, parent_id AS folder_id FROM entries WHERE file_id NOT IN (SELECT folder_id FROM folders)
  UNION
  SELECT leaf_id, parent_id FROM below JOIN entries ON file_id = folder_id
)
SELECT *, stored_bytes - computed_bytes AS drift_bytes
FROM (
  SELECT
    folder_id,
    count(leaf_id) AS leaf_count,
    coalesce(sum(leaf.file_size), 0)::BIGINT AS computed_bytes,
    max(folder.file_size) AS stored_bytes
  FROM folders
  LEFT JOIN below USING (folder_id)
  LEFT JOIN xyf_files AS leaf ON leaf.file_id = leaf_id
  LEFT JOIN xyf_files AS folder ON folder.file_id = folder_id
  GROUP BY folder_id
)
