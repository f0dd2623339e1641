SELECT dev_id, ts_unix, min(seq) AS seq, arg_min(tag, seq) AS tag,
    arg_min(payload, seq) AS payload, count(*) AS n_messages
FROM ${parts/accepted_messages}
GROUP BY dev_id, ts_unix
