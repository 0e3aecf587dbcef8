WITH log AS (
    SELECT client_ip, bytes FROM {{parsed_log}} WHERE client_ip IS NOT NULL
), numbers AS (
    SELECT address, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS number
    FROM (
        SELECT address, TRY_CAST(string_split(address, '.') AS BIGINT[]) AS o
        FROM (SELECT client_ip AS address FROM log UNION SELECT split_part(cidr, '/', 1) FROM address_blocks)
        WHERE regexp_full_match(address, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
    )
    WHERE list_max(o) <= 255
), blocks AS (
    SELECT network_name, number // size * size AS first_number, size
    FROM (
        SELECT network_name, split_part(cidr, '/', 1) AS address,
            CASE WHEN regexp_full_match(cidr, '[^/]*/(\d|[12]\d|3[012])')
                 THEN 1::BIGINT << (32 - split_part(cidr, '/', 2)::INT)
            END AS size
        FROM address_blocks
    )
    JOIN numbers USING (address)
    WHERE network_name IS NOT NULL
), placed AS (
    SELECT address AS client_ip, first(network_name ORDER BY size, network_name) AS network_name
    FROM numbers JOIN blocks ON number >= first_number AND number < first_number + size
    GROUP BY address
)
SELECT network_name, count(*) AS hits, count(DISTINCT client_ip) AS client_count,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM log LEFT JOIN placed USING (client_ip)
GROUP BY network_name
