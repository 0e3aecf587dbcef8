SELECT line_id, client_ip, request_time,
    count(*) FILTER (status = '401') OVER (
        PARTITION BY client_ip ORDER BY epoch(request_time) RANGE BETWEEN 600 PRECEDING AND 1 PRECEDING
    ) AS failures
FROM (
    SELECT DISTINCT line_id, client_ip, request_time, status
    FROM {{parsed_log}}
    WHERE request_time IS NOT NULL AND method = 'POST' AND resource = '/account/login'
)
QUALIFY status = '302' AND failures >= 5
