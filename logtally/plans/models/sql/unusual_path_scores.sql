WITH paths AS (
    SELECT row_number() OVER (ORDER BY path) AS path_id, path, string_split(path, '') AS c, count(*) AS hits,
        count(*) FILTER (status = '200') AS served
    FROM {{parsed_log}}
    WHERE path IS NOT NULL
    GROUP BY path
), grams AS (
    SELECT path_id, served, unnest([concat(c[i], c[i + 1], c[i + 2]) FOR i IN range(1, len(c) - 1)]) AS ngram
    FROM paths
), chances AS (
    SELECT path_id, (sum(served) OVER (PARTITION BY ngram) + 1)
        / (sum(served) OVER (PARTITION BY ngram[1:2])
           + (SELECT count(DISTINCT ngram[3]) + 1 FROM grams WHERE served > 0)) AS chance
    FROM grams
)
SELECT path, hits, surprise_bits
FROM paths JOIN (SELECT path_id, avg(-log2(chance)) AS surprise_bits FROM chances GROUP BY path_id) USING (path_id)
