WITH views AS {{visit_views}}, links AS (
    SELECT here.page, near.page AS related_page, count(DISTINCT client_ip) AS client_count
    FROM (SELECT client_ip, visit, page, step + unnest([-3, -2, -1, 1, 2, 3]) AS step FROM views) here
    JOIN views near USING (client_ip, visit, step)
    WHERE here.page <> near.page
    GROUP BY ALL
)
SELECT page, (row_number() OVER (PARTITION BY page ORDER BY client_count DESC, related_page))::INT AS related_rank,
    related_page, client_count
FROM links
WHERE client_count >= 2
QUALIFY related_rank <= 5
