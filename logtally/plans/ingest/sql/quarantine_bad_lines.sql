SELECT line_id,
    CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
         WHEN client_ip = '' THEN 'no_client'
         WHEN request_time IS NULL THEN 'bad_time'
         WHEN coalesce(method, '') = '' OR coalesce(path, '') = '' THEN 'bad_request'
         WHEN status IS NULL OR NOT regexp_full_match(status, '[1-5]\d\d') THEN 'bad_status'
         WHEN bytes_raw IS DISTINCT FROM '-' AND coalesce(bytes, -1) < 0 THEN 'bad_size'
    END AS reason,
    line
FROM {{parsed_log}}
WHERE reason IS NOT NULL
