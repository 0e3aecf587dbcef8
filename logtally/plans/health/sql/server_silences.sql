WITH gaps AS (
    SELECT server_name, lag(moment) OVER (PARTITION BY server_name ORDER BY moment) AS began, moment AS ended
    FROM (SELECT DISTINCT server_name, epoch_us(collected_at) AS moment FROM access_log)
    WHERE server_name IS NOT NULL
)
SELECT server_name,
    (row_number() OVER (PARTITION BY server_name ORDER BY ended - began DESC, began))::INT AS silence_rank,
    make_timestamp(began) AS silent_from, make_timestamp(ended) AS silent_until
FROM gaps
WHERE began IS NOT NULL
QUALIFY silence_rank <= 3
