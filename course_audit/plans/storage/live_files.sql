SELECT file_id, file_size, mime_type
FROM xyf_files
WHERE mime_type NOT IN ('', 'trash')
