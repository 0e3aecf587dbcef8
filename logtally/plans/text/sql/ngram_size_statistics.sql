WITH counts AS (
    SELECT n, count(*) AS times, count(*) / sum(count(*)) OVER (PARTITION BY n) AS p
    FROM (SELECT run, unnest([1, 2, 3, 4, 5]) AS n FROM {{text_runs}})
    WHERE length(run) >= n
    GROUP BY n, run[1:n]
)
SELECT n, sum(times)::BIGINT AS occurrences, count(*) AS distinct_ngrams,
    count(*) FILTER (times = 1) AS singletons, sum(-p * log2(p)) AS entropy_bits
FROM counts
GROUP BY n
