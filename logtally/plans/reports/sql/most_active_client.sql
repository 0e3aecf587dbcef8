SELECT client_ip, count(*) AS hits
FROM {{parsed_log}}
WHERE client_ip IS NOT NULL
GROUP BY client_ip
ORDER BY hits DESC, client_ip
LIMIT 1
