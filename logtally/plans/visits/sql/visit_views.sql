-- Each page view once, with the number of its client's visit and its step in the client's order.
WITH marked AS (
    SELECT client_ip, request_time, page, row_number() OVER in_order AS step,
        epoch(request_time) - epoch(lag(request_time) OVER in_order) AS pause
    FROM (SELECT DISTINCT line_id, client_ip, request_time, resource AS page FROM {{parsed_log}} WHERE is_page_view)
    WINDOW in_order AS (PARTITION BY client_ip ORDER BY request_time, line_id)
)
SELECT client_ip, request_time, page, step,
    count(*) FILTER (pause > 1800) OVER (PARTITION BY client_ip ORDER BY step) AS visit
FROM marked
