SELECT client_ip, make_timestamp(slot * 300000000) AS window_start, count(DISTINCT resource) AS resource_count,
    count(*) AS hits
FROM (
    SELECT client_ip, resource, floor(epoch(request_time) / 300)::BIGINT - unnest([0, 1]) AS slot
    FROM {{parsed_log}}
    WHERE status = '404' AND resource IS NOT NULL AND request_time IS NOT NULL
)
GROUP BY ALL
HAVING resource_count >= 10
