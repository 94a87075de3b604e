-- Requests per status code and their percent of all rows, largest first.
-- The total is a window over the grouped rows, so the table is read once.
SELECT response,
       count(*) AS requests,
       CAST(round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS DOUBLE) AS pct
FROM logs
GROUP BY response
ORDER BY requests DESC, response NULLS FIRST
