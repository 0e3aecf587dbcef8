SELECT run[1:3] AS ngram, count(*) AS occurrences, min(added_on) AS first_added, max(added_on) AS last_added
FROM {{text_runs}}
WHERE length(run) >= 3
GROUP BY ngram
