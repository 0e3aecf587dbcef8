WITH counts AS (
    SELECT log_month, resource, count(*) AS hits
    FROM {{parsed_log}}
    WHERE log_date IS NOT NULL AND resource IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT later.log_month, later.resource, later.hits, coalesce(earlier.hits, 0) AS previous_hits,
        (later.hits + 1) / (previous_hits + 1) AS growth
    FROM counts later
    LEFT JOIN counts earlier
        ON earlier.resource = later.resource AND earlier.log_month + INTERVAL 1 MONTH = later.log_month
    WHERE later.log_month IN (SELECT log_month + INTERVAL 1 MONTH FROM counts)
)
SELECT log_month,
    (row_number() OVER (PARTITION BY log_month ORDER BY growth DESC, hits DESC, resource))::INT AS growth_rank,
    resource, hits, previous_hits, growth
FROM compared
WHERE growth > 1
QUALIFY growth_rank <= 10
