SELECT line_id, server_name, collected_at, client_ip, n_tokens, method, path, status, bytes_raw, bytes, log_date
FROM {{parsed_log}}
