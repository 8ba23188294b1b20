SELECT pk1 AS item_pk1, crsmain_pk1 AS course_pk1, title
FROM course_contents
WHERE contains(main_data, 'https://media.example.edu/~video/mediaPlayer')
