WITH days AS (
    SELECT log_date, count(*) AS hits, count(*) FILTER (regexp_full_match(status, '5\d\d')) AS errors
    FROM {{parsed_log}}
    WHERE log_date IS NOT NULL AND status IS NOT NULL
    GROUP BY log_date
)
SELECT d.log_date, d.hits, d.errors, sum(earlier.errors) / sum(earlier.hits) AS baseline_share,
    coalesce(d.errors >= 5 AND d.errors * sum(earlier.hits) > 3 * sum(earlier.errors) * d.hits, false) AS is_spike
FROM days d
LEFT JOIN days earlier ON earlier.log_date BETWEEN d.log_date - 28 AND d.log_date - 1
GROUP BY d.log_date, d.hits, d.errors
