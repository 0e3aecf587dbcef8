WITH marked AS (
    SELECT client_ip, request_time, is_page_view, bytes,
        epoch(request_time) - epoch(lag(request_time) OVER (PARTITION BY client_ip ORDER BY request_time)) AS pause
    FROM {{parsed_log}}
    WHERE request_time IS NOT NULL
)
SELECT client_ip, min(request_time) AS session_start, max(request_time) AS session_end, count(*) AS hits,
    count(*) FILTER (is_page_view) AS page_views, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY client_ip ORDER BY request_time) AS session
    FROM marked
)
GROUP BY client_ip, session
