-- The ten most requested URLs; ties by URL.
SELECT url, count(*) AS requests
FROM logs
GROUP BY url
ORDER BY requests DESC, url
LIMIT 10
