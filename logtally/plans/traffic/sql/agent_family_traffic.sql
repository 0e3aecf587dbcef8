SELECT log_month, string_split_regex(agent, '[/ ]')[1] AS agent_family, count(*) AS hits,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY log_month) AS hit_share
FROM {{parsed_log}}
WHERE log_date IS NOT NULL
GROUP BY log_month, agent_family
