SELECT page, count(*) AS views, count(*) FILTER (is_entry) AS entries, count(*) FILTER (stay IS NULL) AS exits,
    count(*) FILTER (is_entry AND stay IS NULL) AS bounces, avg(stay) AS mean_seconds
FROM (
    SELECT page, row_number() OVER in_visit = 1 AS is_entry,
        epoch(lead(request_time) OVER in_visit) - epoch(request_time) AS stay
    FROM {{visit_views}}
    WINDOW in_visit AS (PARTITION BY client_ip, visit ORDER BY step)
)
GROUP BY page
