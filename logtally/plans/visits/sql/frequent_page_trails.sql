SELECT first_page, second_page, third_page, count(*) AS occurrences, count(DISTINCT client_ip) AS client_count
FROM (
    SELECT client_ip, page AS first_page, lead(page) OVER in_visit AS second_page,
        lead(page, 2) OVER in_visit AS third_page
    FROM {{visit_views}}
    WINDOW in_visit AS (PARTITION BY client_ip, visit ORDER BY step)
)
WHERE third_page IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
