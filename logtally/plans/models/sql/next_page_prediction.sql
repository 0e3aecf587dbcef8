SELECT referring_page AS page,
    (row_number() OVER (PARTITION BY referring_page ORDER BY count(*) DESC, resource))::INT AS guess_rank,
    resource AS next_page
FROM {{parsed_log}}
WHERE is_page_view AND referring_page <> resource AND log_date < DATE '2021-11-01'
GROUP BY referring_page, resource
QUALIFY guess_rank <= 3
