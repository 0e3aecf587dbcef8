SELECT status, count(*) AS hits
FROM {{parsed_log}}
WHERE status = '404'
GROUP BY status
