WITH entries AS (
  SELECT file_id, parent_id, file_name, full_path, count(*) AS copies FROM xyf_urls GROUP BY ALL
),
expected AS (
  SELECT
    entries.*,
    parent.file_id AS parent_found,
    CASE WHEN entries.parent_id IS NULL THEN '' ELSE parent.full_path END || '/' || entries.file_name AS expected_path
  FROM entries LEFT JOIN xyf_urls AS parent ON parent.file_id = entries.parent_id
)
SELECT
  file_id,
  parent_id,
  file_name,
  full_path,
  CASE
    WHEN file_id IS NULL OR file_name IS NULL OR full_path IS NULL THEN 'incomplete'
    WHEN parent_id IS NOT NULL AND count(parent_found) = 0 THEN 'missing_parent'
    WHEN NOT bool_or(expected_path = full_path) THEN 'mismatch'
  END AS problem,
  copies
FROM expected
GROUP BY file_id, parent_id, file_name, full_path, copies
HAVING problem IS NOT NULL
