WITH grams AS (
    SELECT lang, unnest([concat(c[i], c[i + 1], c[i + 2]) FOR i IN range(1, len(c) - 1)]) AS ngram
    FROM (SELECT lang, string_split(unnest(string_split_regex(text, '[\r\n]')), '') AS c FROM documents)
)
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, ngram))::INT AS ngram_rank,
    ngram, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM grams
GROUP BY lang, ngram
QUALIFY ngram_rank <= 100
