SELECT line_id, user_name, request_time, protocol, resource, query_string, referrer, agent
FROM {{parsed_log}}
