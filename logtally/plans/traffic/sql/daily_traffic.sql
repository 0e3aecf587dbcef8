SELECT log_date, count(*) AS hits, count(DISTINCT client_ip) AS client_count,
    count(*) FILTER (status = '404') AS not_found_hits, sum(bytes)::BIGINT AS total_bytes,
    (sum(bytes) FILTER (status = '200'))::BIGINT AS ok_bytes
FROM {{parsed_log}}
WHERE log_date IS NOT NULL
GROUP BY log_date
