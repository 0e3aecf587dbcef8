-- access_log with all fields, found by splitting where the library uses patterns.
WITH pieces AS (
    SELECT *,
        CASE WHEN line = '' OR rtrim(line, ' ') <> '' THEN string_split(rtrim(line, ' '), ' ') END AS tokens,
        string_split(rtrim(line, '"'), '"') AS quoted,
        CASE WHEN strpos(line, '[') > 0 AND strpos(line, ']') > strpos(line, '[')
             THEN substr(line, strpos(line, '[') + 1, strpos(line, ']') - strpos(line, '[') - 1)
        END AS time_text
    FROM access_log
), words AS (
    SELECT *,
        CASE WHEN quoted[2] = '' OR rtrim(quoted[2], ' ') <> ''
             THEN string_split(rtrim(quoted[2], ' '), ' ')
        END AS request,
        string_split(regexp_replace(quoted[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') AS tail,
        CASE WHEN regexp_matches(time_text, '^\d\d/[A-Z][a-z]{2}/\d{4}:') AND time_text[8:11] <> '0000'
             THEN CAST(try_strptime(time_text[1:11], '%d/%b/%Y') AS DATE)
        END AS log_date,
        CASE WHEN regexp_full_match(time_text, '.{12}([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d\d[0-5]\d')
                  AND time_text[23:26] <= '1800'
             THEN TRY_CAST(time_text[13:14] AS INT) * 3600 + TRY_CAST(time_text[16:17] AS INT) * 60
                  + TRY_CAST(time_text[19:20] AS INT)
                  - IF(time_text[22] = '-', -1, 1)
                    * (TRY_CAST(time_text[23:24] AS INT) * 3600 + TRY_CAST(time_text[25:26] AS INT) * 60)
        END AS utc_seconds
    FROM pieces
), fields AS (
    SELECT line_id, server_name, make_timestamp(epoch_us(collected_at)) AS collected_at, line,
        tokens[1] AS client_ip,
        CAST(coalesce(len(tokens), 0) AS INT) AS n_tokens,
        request[1] AS method,
        request[2] AS path,
        request[3] AS protocol,
        tail[1] AS status,
        tail[2] AS bytes_raw,
        CASE WHEN regexp_full_match(tail[2], '[+-]?\d+') THEN TRY_CAST(tail[2] AS BIGINT) END AS bytes,
        log_date,
        CAST(date_trunc('month', log_date) AS DATE) AS log_month,
        log_date + to_seconds(utc_seconds) AS request_time,
        CASE WHEN starts_with(tokens[4], '[') AND tokens[3] NOT IN ('', '-') THEN tokens[3] END AS user_name,
        string_split(request[2], '?')[1] AS resource,
        CASE WHEN contains(request[2], '?')
             THEN substr(request[2], strpos(request[2], '?') + 1)
        END AS query_string,
        nullif(nullif(quoted[4], ''), '-') AS referrer,
        nullif(nullif(quoted[6], ''), '-') AS agent,
        CASE WHEN starts_with(quoted[4], 'https://www.site.example/')
             THEN string_split(substr(quoted[4], length('https://www.site.example/')), '?')[1]
        END AS referring_page
    FROM words
)
SELECT *,
    coalesce(request_time IS NOT NULL AND method = 'GET' AND status IN ('200', '304')
             AND (ends_with(resource, '/') OR ends_with(resource, '.html')), false) AS is_page_view
FROM fields
