WITH counts AS (
    SELECT resource, split_part(piece, '=', 1) AS parameter_name,
        regexp_replace(piece, '^[^=]*=?', '') AS value, count(*) AS times
    FROM (SELECT resource, unnest(string_split(query_string, '&')) AS piece FROM {{parsed_log}})
    WHERE piece <> ''
    GROUP BY ALL
)
SELECT resource, parameter_name, sum(times)::BIGINT AS occurrences, count(*) AS value_count,
    first(value ORDER BY times DESC, value) AS top_value
FROM counts
GROUP BY resource, parameter_name
