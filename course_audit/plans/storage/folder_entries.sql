SELECT file_id, parent_id, file_name, full_path
FROM xyf_urls
WHERE parent_id IN (SELECT file_id FROM xyf_urls WHERE full_path = '/internal/courses')
