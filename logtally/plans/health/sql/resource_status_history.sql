WITH days AS (
    SELECT resource, log_date, IF(bool_or(status = '200'), 'served', 'missing') AS state, count(*) AS requests
    FROM {{parsed_log}}
    WHERE resource IS NOT NULL AND log_date IS NOT NULL AND status IN ('200', '404')
    GROUP BY resource, log_date
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY resource ORDER BY log_date)
        - row_number() OVER (PARTITION BY resource, state ORDER BY log_date) AS island
    FROM days
)
SELECT resource, min(log_date) AS first_date, max(log_date) AS last_date, state, sum(requests)::BIGINT AS hits
FROM islands
GROUP BY resource, state, island
QUALIFY count(*) OVER (PARTITION BY resource) >= 2
