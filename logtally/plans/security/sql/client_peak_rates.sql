SELECT client_ip, count(*) AS hits, max(span_hits) AS peak_hits,
    first(request_time ORDER BY span_hits DESC, request_time) AS peak_start
FROM (
    SELECT client_ip, request_time,
        count(*) OVER (
            PARTITION BY client_ip ORDER BY epoch(request_time) RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING
        ) AS span_hits
    FROM {{parsed_log}}
    WHERE request_time IS NOT NULL
)
GROUP BY client_ip
