SELECT utc_weekday::INT AS utc_weekday, utc_hour::INT AS utc_hour, count(request_time) AS hits,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes, coalesce(max(hits_that_hour), 0) AS peak_hits
FROM (SELECT range // 24 + 1 AS utc_weekday, range % 24 AS utc_hour FROM range(168))
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY date_trunc('hour', request_time)) AS hits_that_hour FROM {{parsed_log}})
    ON utc_weekday = isodow(request_time) AND utc_hour = hour(request_time)
GROUP BY ALL
