-- uses: live_files
SELECT file_id, parent_id, file_name, full_path, file_size, mime_type
FROM xyf_urls JOIN live_files USING (file_id)
