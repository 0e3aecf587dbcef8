SELECT client_ip, count(*) AS hits, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM {{parsed_log}}
WHERE n_tokens >= 7 AND bytes_raw IS NOT NULL
GROUP BY client_ip
ORDER BY hits DESC, client_ip
LIMIT 3
