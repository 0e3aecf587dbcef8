SELECT method, count(*) AS hits
FROM {{parsed_log}}
WHERE method IS NOT NULL
GROUP BY method
