WITH paths AS (
    SELECT string_split(path, '') AS c, count(*) AS requests, count(*) FILTER (status = '404') AS missing
    FROM {{parsed_log}}
    WHERE path IS NOT NULL AND status IS NOT NULL
    GROUP BY path
)
SELECT ngram, sum(requests)::BIGINT AS hits, sum(missing)::BIGINT AS not_found_hits,
    sum(missing) / sum(requests) AS not_found_share
FROM (
    SELECT requests, missing,
        unnest(list_distinct([concat(c[i], c[i + 1], c[i + 2], c[i + 3]) FOR i IN range(1, len(c) - 2)])) AS ngram
    FROM paths
)
GROUP BY ngram
HAVING sum(missing) >= 5 AND 2 * sum(missing) > sum(requests)
