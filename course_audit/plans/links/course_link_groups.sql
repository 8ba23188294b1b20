-- uses: cross_course_links
WITH RECURSIVE ties AS (
  SELECT from_course AS one, to_course AS other FROM cross_course_links WHERE target_exists
  UNION
  SELECT to_course, from_course FROM cross_course_links WHERE target_exists
),
smallest (course, group_id) USING KEY (course) AS (
  SELECT DISTINCT lower(course_id), lower(course_id) FROM course_main WHERE course_id IS NOT NULL
  UNION ALL
  SELECT other, min(changed.group_id)
  FROM smallest AS changed
  JOIN ties ON one = changed.course
  JOIN recurring.smallest AS known ON known.course = other
  WHERE changed.group_id < known.group_id
  GROUP BY other
)
SELECT course, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM smallest
