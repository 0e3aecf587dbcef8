SELECT row_number() OVER (ORDER BY ngram) AS line_number, concat(ngram, chr(9), occurrences) AS line
FROM {{merge_ngram_counts}}
