SELECT date_trunc('hour', request_time) AS hour_start, status, count(*) FILTER (NOT is_late) AS hits,
    coalesce(sum(bytes) FILTER (NOT is_late), 0)::BIGINT AS total_bytes, count(*) FILTER (is_late) AS late_hits
FROM (SELECT *, collected_at > request_time + INTERVAL 3600 SECOND AS is_late FROM {{parsed_log}})
WHERE request_time IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
