SELECT status, len(sizes) AS responses,
    sizes[(50 * len(sizes) + 99) // 100] AS p50_bytes,
    sizes[(95 * len(sizes) + 99) // 100] AS p95_bytes,
    sizes[(99 * len(sizes) + 99) // 100] AS p99_bytes,
    sizes[-1] AS max_bytes
FROM (SELECT status, list(bytes ORDER BY bytes) AS sizes FROM {{parsed_log}} WHERE bytes IS NOT NULL GROUP BY status)
