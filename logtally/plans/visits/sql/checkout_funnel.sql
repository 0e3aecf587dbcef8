WITH shop AS (
    SELECT *, min(step) FILTER (starts_with(page, '/shop/')) OVER (PARTITION BY client_ip, visit) AS step_1
    FROM {{visit_views}}
), cart AS (
    SELECT *, min(step) FILTER (starts_with(page, '/cart/') AND step > step_1)
        OVER (PARTITION BY client_ip, visit) AS step_2
    FROM shop
), checkout AS (
    SELECT *, min(step) FILTER (starts_with(page, '/checkout/') AND step > step_2)
        OVER (PARTITION BY client_ip, visit) AS step_3
    FROM cart
), reached AS (
    SELECT date_trunc('month', min(request_time))::DATE AS utc_month,
        [min(step_1), min(step_2), min(step_3),
         min(step) FILTER (starts_with(page, '/checkout/done.html') AND step > step_3)] AS steps
    FROM checkout
    GROUP BY client_ip, visit
)
SELECT utc_month, stage, count(steps[stage]) AS visits
FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage FROM reached)
GROUP BY ALL
