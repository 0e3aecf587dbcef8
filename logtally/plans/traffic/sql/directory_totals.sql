SELECT array_to_string(names[1:depth], '/') || '/' AS directory, depth::INT AS depth, count(*) AS hits,
    count(DISTINCT resource) AS resource_count, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM (
    SELECT resource, bytes, string_split(resource, '/') AS names, unnest(range(1, len(names))) AS depth
    FROM {{parsed_log}}
    WHERE starts_with(resource, '/')
)
GROUP BY 1, 2
