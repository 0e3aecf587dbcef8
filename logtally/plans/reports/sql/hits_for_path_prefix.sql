SELECT 'hits' AS label, count(*) AS hits
FROM {{parsed_log}}
WHERE starts_with(path, '/images/smilies/')
HAVING count(*) > 0
