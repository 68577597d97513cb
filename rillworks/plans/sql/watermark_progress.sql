SELECT batch_hour, count(*) AS input_lines, count(reason) AS malformed_lines,
    count(*) FILTER (reason IS NULL AND date_trunc('minute', ts) + INTERVAL 1 MINUTE <= mark)
        AS late_lines,
    strftime(mark AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d %H:%M:%S')
        AS watermark_local
FROM checked_lines JOIN feed_marks USING (feed, batch_hour)
WHERE feed = 'word_event_lines'
GROUP BY batch_hour, mark
