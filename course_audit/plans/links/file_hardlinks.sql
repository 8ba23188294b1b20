-- uses: item_links
SELECT *, replace(regexp_extract(url, '/bbcswebdav(/courses/[^?#]*)', 1), '%20', ' ') AS target_path
FROM item_links
WHERE flagged AND contains(url, '/bbcswebdav/courses/')
