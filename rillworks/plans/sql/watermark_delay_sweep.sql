WITH fates AS (
    SELECT delay_seconds, line_id,
        date_trunc('minute', ts) + to_seconds(delay_seconds) <= mark AS dropped,
        date_trunc('minute', ts) + to_seconds(delay_seconds) > final_mark AS pending
    FROM (SELECT unnest([0, 10, 60, 300, 600, 1800, 3600]) AS delay_seconds)
    LEFT JOIN (word_events JOIN feed_marks USING (batch_hour)) ON feed = 'word_event_lines'
)
SELECT delay_seconds, count(*) FILTER (dropped) AS dropped_lines,
    count(*) FILTER (pending) AS pending_lines,
    count(line_id) - dropped_lines - pending_lines AS emitted_lines
FROM fates
GROUP BY delay_seconds
