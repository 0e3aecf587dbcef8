SELECT client_ip, count(*) AS hits
FROM {{parsed_log}}
WHERE client_ip IN ('96.32.128.5', '198.51.100.5')
GROUP BY client_ip
