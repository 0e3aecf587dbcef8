SELECT client_ip, count(*) AS hits, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    row_number() OVER ranking AS hit_rank, sum(count(*)) OVER ranking / sum(count(*)) OVER () AS running_share
FROM {{parsed_log}}
WHERE n_tokens >= 7 AND bytes_raw IS NOT NULL
GROUP BY client_ip
WINDOW ranking AS (ORDER BY count(*) DESC, client_ip)
