SELECT 'data' AS label, sum(bytes)::BIGINT AS total_bytes
FROM {{parsed_log}}
WHERE log_date = DATE '2020-12-19'
HAVING count(bytes) > 0
