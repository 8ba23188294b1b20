-- uses: live_files
SELECT *
FROM live_files
ORDER BY file_size DESC NULLS FIRST
