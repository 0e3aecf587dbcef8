WITH downloads AS (
    SELECT resource, bytes, row_number() OVER (PARTITION BY path, client_ip, log_date, bytes) > 1 AS is_repeat
    FROM (
        SELECT DISTINCT line_id, resource, path, client_ip, log_date, bytes
        FROM {{parsed_log}}
        WHERE method = 'GET' AND status = '200' AND bytes > 0 AND path IS NOT NULL AND log_date IS NOT NULL
    )
)
SELECT resource, count(*) AS downloads, sum(bytes)::BIGINT AS total_bytes, count(*) FILTER (is_repeat) AS repeats,
    (sum(bytes) FILTER (is_repeat))::BIGINT AS repeated_bytes
FROM downloads
GROUP BY resource
HAVING repeats > 0
