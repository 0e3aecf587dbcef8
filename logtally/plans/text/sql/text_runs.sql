-- One row per position of text_lines.line, with the next six characters or the rest of its line.
SELECT corpus, added_on,
    unnest([concat(c[i], c[i + 1], c[i + 2], c[i + 3], c[i + 4], c[i + 5]) FOR i IN range(1, len(c) + 1)]) AS run
FROM (
    SELECT corpus, added_on, string_split(unnest(string_split_regex(line, '[\r\n]')), '') AS c
    FROM text_lines
)
