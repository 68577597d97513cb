WITH restart AS (
    SELECT max(committed_at) + INTERVAL 1 HOUR AS moment FROM offset_commits
    WHERE group_name = 'archiver' AND topic = 'chat-text'
),
log AS (
    SELECT *, max(record_ts) OVER (PARTITION BY partition_no ORDER BY offset_no)
        > (SELECT moment FROM restart) AS live
    FROM records WHERE topic = 'chat-text'
)
SELECT partition_no, offset_no, if(live, 'live', 'backlog') AS phase, record_key, record_value
FROM log LEFT JOIN (FROM positions WHERE group_name = 'archiver') USING (topic, partition_no)
WHERE coalesce(offset_no >= next_offset, live)
