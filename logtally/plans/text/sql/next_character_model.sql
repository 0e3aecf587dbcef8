SELECT ngram[1:2] AS context, ngram[3] AS next_char, occurrences,
    (occurrences + 1) / (sum(occurrences) OVER (PARTITION BY ngram[1:2]) + count(DISTINCT ngram[3]) OVER ())
        AS probability
FROM {{merge_ngram_counts}}
