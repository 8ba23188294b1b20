-- uses: classify_links
SELECT url, rule, count(*) AS link_count, (sum(count(*)) OVER ())::BIGINT AS total_links
FROM classify_links
WHERE flagged
GROUP BY url, rule
QUALIFY 1000 * link_count >= total_links
