SELECT
  *,
  regexp_full_match(
    file_name,
    '.+\.(aiff|wav|flac|m4a|wma|mp3|aac|ra|rm|aup|mid|3gp|avi|flv|m1v|m2v|fla|m4v|mkv|mov|mpeg|mpg|swf|wmv)',
    'i'
  ) AS is_media,
  regexp_full_match(file_name, '.+\.mp4', 'i') AS is_mp4
FROM xyf_urls
