SELECT 'data' AS label, sum(bytes)::BIGINT AS total_bytes
FROM {{parsed_log}}
WHERE log_date = DATE '2022-01-16' AND status = '200'
HAVING count(bytes) > 0
