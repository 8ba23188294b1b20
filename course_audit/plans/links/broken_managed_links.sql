-- uses: managed_links
SELECT item_pk1, file_id, course_pk1, coalesce(mime_type, 'missing') AS problem, count(*) AS occurrences
FROM managed_links LEFT JOIN xyf_files USING (file_id)
WHERE xyf_files.file_id IS NULL OR mime_type = 'trash'
GROUP BY ALL
