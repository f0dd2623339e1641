SELECT username AS dev_id, connected,
    max(ts) FILTER (connected) OVER (PARTITION BY username) AS last_connection,
    max(ts) FILTER (NOT connected) OVER (PARTITION BY username) AS last_disconnection,
    if(len(string_split(conn_name, '->')) = 2,
        split_part(regexp_replace(split_part(conn_name, '->', 2), '^\s+|\s+$', '', 'g'), ':', 1),
        '') AS last_ip
FROM ${parts/connection_log}
QUALIFY next_ts IS NULL
