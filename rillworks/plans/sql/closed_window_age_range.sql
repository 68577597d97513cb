SELECT window_end - INTERVAL 5 MINUTE AS window_start, window_end, count(*) AS events,
    min(age) AS least_age, max(age) AS greatest_age
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end
    FROM good_lines JOIN feed_marks USING (feed, batch_hour)
    WHERE feed = 'age_event_lines' AND year(ts) >= 1970
)
WHERE (mark IS NULL OR window_end > mark) AND window_end <= final_mark
GROUP BY window_end
