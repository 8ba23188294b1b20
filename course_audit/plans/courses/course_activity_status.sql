SELECT
  pk1 AS course_pk1,
  course_id,
  count(DISTINCT users_pk1) AS user_count,
  max(last_access_date) AS last_access,
  (DATE '2016-03-01' - last_access::DATE)::INTEGER AS idle_days,
  CASE
    WHEN last_access IS NULL THEN 'never_accessed'
    WHEN last_access > TIMESTAMP '2015-03-02' THEN 'active'
    WHEN last_access > dtcreated THEN 'idle'
    ELSE 'unused_since_creation'
  END AS status
FROM course_main LEFT JOIN course_users ON crsmain_pk1 = pk1
GROUP BY pk1, course_id, dtcreated
