SELECT resource, referring_page, count(*) AS hits, min(log_date) AS first_date, max(log_date) AS last_date,
    ever_served
FROM (SELECT *, bool_or(status = '200') OVER (PARTITION BY resource) AS ever_served FROM {{parsed_log}})
WHERE status = '404' AND resource IS NOT NULL
GROUP BY ALL
