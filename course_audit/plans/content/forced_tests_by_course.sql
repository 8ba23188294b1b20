-- uses: assessment_placements
SELECT course_pk1, count(*) AS forced_tests
FROM assessment_placements
WHERE forced AND placements > 0
GROUP BY course_pk1
