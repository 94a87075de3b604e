-- The ten client hosts with the most error responses (status 400 and above).
SELECT host, count(*) AS errors
FROM logs
WHERE response >= 400
GROUP BY host
ORDER BY errors DESC, host
LIMIT 10
