WITH views AS (
    SELECT DISTINCT client_ip, request_time, line_id, resource,
        translate(regexp_extract(referrer, '^https?://([^/?#:]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM {{parsed_log}}
    WHERE is_page_view
), credits AS (
    SELECT referral.host AS referrer_host,
        row_number() OVER (PARTITION BY checkout.line_id ORDER BY referral.request_time, referral.line_id) AS place,
        count(*) OVER (PARTITION BY checkout.line_id) AS referrals
    FROM (FROM views WHERE resource = '/checkout/done.html') AS checkout
    LEFT JOIN (FROM views WHERE host NOT IN ('', 'www.site.example')) AS referral
        ON referral.client_ip = checkout.client_ip
        AND epoch(referral.request_time) >= epoch(checkout.request_time) - 30 * 86400
        AND (referral.request_time, referral.line_id) <= (checkout.request_time, checkout.line_id)
)
SELECT referrer_host, count(*) FILTER (place = 1) AS first_checkouts,
    count(*) FILTER (place = referrals) AS last_checkouts, sum(1 / referrals) AS shared_checkouts
FROM credits
GROUP BY referrer_host
