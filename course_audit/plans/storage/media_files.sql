-- uses: media_files_all_terms
SELECT *
FROM media_files_all_terms
WHERE starts_with(file_path, '/courses/1157-UNI00-')
