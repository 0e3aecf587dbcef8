WITH usable AS (
    SELECT count(*) AS all_lines,
        count(path) AS hits_for_path_prefix,
        count(path) AS most_hit_path,
        count(client_ip) AS hits_for_client,
        count(client_ip) AS most_active_client,
        count(method) AS hits_by_method,
        count(status) AS hits_for_status,
        count(bytes) FILTER (log_date IS NOT NULL) AS bytes_on_date,
        count(bytes) FILTER (log_date IS NOT NULL) AS bytes_on_date_with_status,
        count(bytes_raw) FILTER (n_tokens >= 7) AS top_clients_with_bytes
    FROM {{parsed_log}}
)
SELECT report, usable_lines, all_lines - usable_lines AS skipped_lines
FROM (UNPIVOT usable ON COLUMNS(* EXCLUDE (all_lines)) INTO NAME report VALUE usable_lines)
