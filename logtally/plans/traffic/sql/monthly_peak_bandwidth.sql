WITH busy AS (
    SELECT make_timestamp(floor(epoch(request_time) / 300)::BIGINT * 300000000) AS slot, sum(bytes) AS volume
    FROM {{parsed_log}}
    WHERE request_time IS NOT NULL AND bytes > 0
    GROUP BY slot
), slots AS (
    SELECT utc_month, unnest(range(utc_month, utc_month + INTERVAL 1 MONTH, INTERVAL 5 MINUTE)) AS slot
    FROM (SELECT DISTINCT date_trunc('month', slot)::TIMESTAMP AS utc_month FROM busy)
), volumes AS (
    SELECT utc_month, slot, coalesce(volume, 0)::BIGINT AS volume FROM slots LEFT JOIN busy USING (slot)
)
SELECT utc_month::DATE AS utc_month, sum(volume)::BIGINT AS total_bytes, max(volume) AS peak_bytes,
    first(slot ORDER BY volume DESC, slot) AS peak_start,
    list(volume ORDER BY volume)[(95 * count(*) + 99) // 100] AS p95_bytes
FROM volumes
GROUP BY utc_month
