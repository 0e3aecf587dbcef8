WITH seen AS (
    SELECT client_ip, log_date AS seen_on, min(log_date) OVER (PARTITION BY client_ip) AS first_seen
    FROM (SELECT DISTINCT client_ip, log_date FROM {{parsed_log}} WHERE log_date IS NOT NULL)
)
SELECT log_date,
    count(DISTINCT client_ip) FILTER (first_seen = log_date) AS new_clients,
    count(DISTINCT client_ip) FILTER (seen_on = log_date) AS clients_1d,
    count(DISTINCT client_ip) FILTER (seen_on > log_date - 7) AS clients_7d,
    count(DISTINCT client_ip) AS clients_30d
FROM (SELECT DISTINCT seen_on AS log_date FROM seen)
JOIN seen ON seen_on BETWEEN log_date - 29 AND log_date
GROUP BY log_date
