SELECT log_date, count(*) AS stored_rows, count(DISTINCT line_id) AS distinct_lines,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM {{parsed_log}}
GROUP BY log_date
