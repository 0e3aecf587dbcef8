SELECT path, count(*) AS hits
FROM {{parsed_log}}
WHERE path IS NOT NULL
GROUP BY path
ORDER BY hits DESC, path
LIMIT 1
