SELECT log_date, client_ip, count(*) AS hits, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT line_id, log_date, client_ip, bytes FROM {{parsed_log}})
WHERE log_date IS NOT NULL AND client_ip IS NOT NULL
GROUP BY ALL
