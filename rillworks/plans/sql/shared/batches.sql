-- Hourly batches of single feeds: each row with its batch's watermark and the final one.
feed_marks AS (
    SELECT feed, batch_hour,
        max(max(ts)) OVER (PARTITION BY feed ORDER BY batch_hour
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS mark,
        max(max(ts)) OVER (PARTITION BY feed) - INTERVAL 1 MINUTE AS final_mark
    FROM (SELECT feed, batch_hour, CASE WHEN reason IS NULL THEN ts END AS ts FROM checked_lines)
    GROUP BY feed, batch_hour
),
minute_events AS (
    SELECT word_events.*, date_trunc('minute', ts) AS window_start,
        coalesce(window_start + INTERVAL 1 MINUTE <= mark, false) AS late,
        window_start + INTERVAL 1 MINUTE <= final_mark AS closed
    FROM word_events JOIN feed_marks USING (batch_hour) WHERE feed = 'word_event_lines'
),
marked_visits AS (
    SELECT visits.*, mark, final_mark, coalesce(ts <= mark, false) AS late
    FROM visits JOIN feed_marks USING (batch_hour) WHERE feed = 'visit_lines'
)
