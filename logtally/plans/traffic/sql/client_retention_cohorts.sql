WITH active AS (
    SELECT log_month, min(log_month) OVER (PARTITION BY client_ip) AS cohort_month
    FROM (SELECT DISTINCT client_ip, log_month FROM {{parsed_log}} WHERE log_date IS NOT NULL)
)
SELECT cohort_month, date_diff('month', cohort_month, log_month)::INT AS months_later, count(*) AS active_clients,
    count(*) / first(count(*)) OVER (PARTITION BY cohort_month ORDER BY log_month) AS retention
FROM active
GROUP BY cohort_month, log_month
