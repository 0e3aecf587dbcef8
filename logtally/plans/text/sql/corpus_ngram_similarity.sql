WITH counts AS (
    SELECT corpus, run[1:3] AS ngram, count(*)::DOUBLE AS times
    FROM {{text_runs}}
    WHERE length(run) >= 3 AND corpus IS NOT NULL
    GROUP BY ALL
), norms AS (
    SELECT corpus, sqrt(sum(times * times)) AS norm FROM counts GROUP BY corpus
), products AS (
    SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, count(*) AS shared, sum(a.times * b.times) AS product
    FROM counts a JOIN counts b USING (ngram)
    GROUP BY ALL
)
SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, coalesce(shared, 0) AS shared_ngrams,
    coalesce(product, 0) / (a.norm * b.norm) AS cosine
FROM norms a
JOIN norms b ON a.corpus < b.corpus
LEFT JOIN products p ON p.corpus_a = a.corpus AND p.corpus_b = b.corpus
