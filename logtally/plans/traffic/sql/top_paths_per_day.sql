SELECT log_date, (row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, path))::INT AS hit_rank,
    path, count(*) AS hits
FROM {{parsed_log}}
WHERE log_date IS NOT NULL AND path IS NOT NULL
GROUP BY log_date, path
QUALIFY hit_rank <= 10
