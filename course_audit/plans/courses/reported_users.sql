-- uses: user_directory
SELECT *
FROM user_directory
WHERE regexp_matches(user_id, '^[a-z]')
