SELECT log_month, method, status, count(*) AS hits, count(DISTINCT client_ip) AS client_count,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM {{parsed_log}}
WHERE log_date IS NOT NULL AND method IS NOT NULL AND status IS NOT NULL
GROUP BY CUBE (log_month, method, status)
HAVING count(*) > 0
