SELECT
  pk1 AS item_pk1,
  parent_pk1,
  replace(
    replace(title, 'VISTA_ORGANIZER_PAGES.label', 'Course Content'),
    'COURSE_DEFAULT.Content.CONTENT_LINK.label',
    'Content'
  ) AS display_title
FROM course_contents
