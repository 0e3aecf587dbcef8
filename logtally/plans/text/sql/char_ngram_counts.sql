SELECT run[1:2] AS ngram, count(*) AS occurrences
FROM {{text_runs}}
WHERE length(run) >= 2
GROUP BY ngram
