WITH arrivals AS (
    SELECT client_ip, resource,
        translate(regexp_extract(referrer, '^https?://([^/?#:]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS referrer_host
    FROM {{parsed_log}}
    WHERE is_page_view AND referrer_host NOT IN ('', 'www.site.example')
)
SELECT referrer_host, count(*) AS views, count(DISTINCT client_ip) AS client_count,
    first(resource ORDER BY times DESC, resource) AS top_page
FROM (SELECT *, count(*) OVER (PARTITION BY referrer_host, resource) AS times FROM arrivals)
GROUP BY referrer_host
