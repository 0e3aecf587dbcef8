SELECT watch_id, count(log_date) AS hits, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    max(log_date) AS last_seen
FROM watched_clients AS entry
LEFT JOIN {{parsed_log}} AS log
    ON log.client_ip = entry.client_ip
    AND log_date BETWEEN coalesce(from_date, DATE '0001-01-01') AND coalesce(until_date, DATE '9999-12-31')
GROUP BY watch_id
