WITH log AS (
    SELECT path, client_ip, bytes FROM {{parsed_log}} WHERE path IS NOT NULL
), placed AS (
    SELECT path, first(section_name ORDER BY length(path_prefix) DESC, section_name) AS section_name
    FROM (SELECT DISTINCT path FROM log)
    JOIN site_sections ON starts_with(path, path_prefix) AND section_name IS NOT NULL
    GROUP BY path
)
SELECT section_name, count(*) AS hits, count(DISTINCT client_ip) AS client_count,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM log LEFT JOIN placed USING (path)
GROUP BY section_name
