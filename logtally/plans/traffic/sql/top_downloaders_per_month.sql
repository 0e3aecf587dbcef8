WITH downloads AS (
    SELECT log_month, client_ip, resource, count(*) AS requests, sum(bytes) AS volume
    FROM {{parsed_log}}
    WHERE log_date IS NOT NULL AND resource IS NOT NULL AND bytes IS NOT NULL
    GROUP BY ALL
)
SELECT log_month,
    (row_number() OVER (PARTITION BY log_month ORDER BY sum(volume) DESC, client_ip))::INT AS byte_rank,
    client_ip, sum(requests)::BIGINT AS hits, sum(volume)::BIGINT AS total_bytes,
    first(resource ORDER BY volume DESC, resource) AS main_resource
FROM downloads
GROUP BY log_month, client_ip
QUALIFY byte_rank <= 3
