-- uses: flagged_items
SELECT left(course_id, 4) AS term, course_id, arg_min(link_found, item_pk1) AS link_found
FROM flagged_items
JOIN course_contents ON course_contents.pk1 = item_pk1
JOIN course_main ON course_main.pk1 = course_pk1
WHERE regexp_matches(course_id, '^1[0-9]{2}[1478]-UNI00-[A-Z]') AND contains(main_data, '<a')
GROUP BY ALL
