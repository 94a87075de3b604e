-- Requests per two-digit hour text (characters 12-13 of the datetime text);
-- rows without a datetime are left out.
SELECT substr(CAST(datetime AS STRING), 12, 2) AS hour,
       count(*) AS requests
FROM logs
WHERE datetime IS NOT NULL
GROUP BY substr(CAST(datetime AS STRING), 12, 2)
ORDER BY hour
