SELECT 'top_clients_with_bytes' AS report, client_ip AS report_key, hits, total_bytes
FROM {{top_clients_with_bytes}}
UNION ALL SELECT 'hits_for_path_prefix', label, hits, NULL FROM {{hits_for_path_prefix}}
UNION ALL SELECT 'hits_for_client', client_ip, hits, NULL FROM {{hits_for_client}}
UNION ALL SELECT 'hits_by_method', method, hits, NULL FROM {{hits_by_method}}
UNION ALL SELECT 'most_hit_path', path, hits, NULL FROM {{most_hit_path}}
UNION ALL SELECT 'most_active_client', client_ip, hits, NULL FROM {{most_active_client}}
UNION ALL SELECT 'hits_for_status', status, hits, NULL FROM {{hits_for_status}}
UNION ALL SELECT 'bytes_on_date', label, NULL, total_bytes FROM {{bytes_on_date}}
UNION ALL SELECT 'bytes_on_date_with_status', label, NULL, total_bytes FROM {{bytes_on_date_with_status}}
