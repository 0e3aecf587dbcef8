WITH lines AS (
    SELECT DISTINCT line_id, server_name, (floor(epoch(collected_at)) - epoch(request_time))::BIGINT AS delay
    FROM {{parsed_log}}
    WHERE server_name IS NOT NULL AND request_time IS NOT NULL
), servers AS (
    SELECT server_name, count(*) AS all_lines, list_sort(list(delay) FILTER (abs(delay) <= 180 * 86400)) AS delays
    FROM lines
    GROUP BY server_name
)
SELECT server_name, coalesce(len(delays), 0) AS line_count, all_lines - line_count AS implausible_lines,
    delays[1] AS min_seconds,
    delays[(50 * len(delays) + 99) // 100] AS p50_seconds,
    delays[(95 * len(delays) + 99) // 100] AS p95_seconds,
    delays[(99 * len(delays) + 99) // 100] AS p99_seconds,
    delays[-1] AS max_seconds,
    p50_seconds < 0 AS clock_is_ahead
FROM servers
