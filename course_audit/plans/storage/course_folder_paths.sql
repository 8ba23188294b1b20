SELECT *, 'content' AS area, split_part(full_path, '/', 3) AS course_folder
FROM xyf_urls
WHERE full_path LIKE '/courses/%/%'
UNION ALL
SELECT *, 'uploads', split_part(full_path, '/', 4)
FROM xyf_urls
WHERE full_path LIKE '/internal/courses/%/%'
