SELECT client_ip, session_start, session_end, hits, total_bytes
FROM {{client_sessions}}
