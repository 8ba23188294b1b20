-- uses: paths_by_name_kind, live_files
WITH settings AS (
  SELECT mb_threshold, unnest([false, true]) AS with_mp4
  FROM (SELECT unnest([10, 25, 50, 100, 250, 1000]) AS mb_threshold)
),
reported AS (
  SELECT mb_threshold, with_mp4, file_id, file_size, count(*) AS paths
  FROM paths_by_name_kind
  JOIN live_files USING (file_id)
  JOIN settings ON file_size > 1000000 * CASE WHEN is_media OR (with_mp4 AND is_mp4) THEN 1 ELSE mb_threshold END
  WHERE starts_with(full_path, '/courses/')
  GROUP BY ALL
)
SELECT
  mb_threshold,
  with_mp4,
  coalesce(sum(paths), 0)::BIGINT AS row_count,
  count(file_id) AS file_count,
  coalesce(sum(file_size), 0)::BIGINT AS total_bytes
FROM settings LEFT JOIN reported USING (mb_threshold, with_mp4)
GROUP BY ALL
