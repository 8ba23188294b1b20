-- uses: item_links, course_terms
SELECT *, link_count / sum(link_count) OVER (PARTITION BY term) AS "share"
FROM (
  SELECT
    coalesce(term, 'none') AS term,
    rule,
    count(*) AS link_count,
    count(DISTINCT url) AS url_count,
    count(DISTINCT item_pk1) AS item_count,
    count(DISTINCT course_terms.course_pk1) AS course_count
  FROM item_links LEFT JOIN course_terms USING (course_pk1)
  GROUP BY ALL
)
