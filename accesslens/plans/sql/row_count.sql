-- Number of requests in the table.
SELECT count(*) AS requests
FROM logs
