SELECT window_start, sex, count(*) AS pv, count(DISTINCT name) AS uv
FROM (
    SELECT fields[1] AS name, time_bucket(INTERVAL 2 MINUTE, ts) AS window_start
    FROM good_lines JOIN feed_marks USING (feed, batch_hour)
    WHERE feed = 'age_event_lines'
        AND (mark IS NULL OR window_start + INTERVAL 2 MINUTE > mark)
        AND window_start + INTERVAL 2 MINUTE <= final_mark
) LEFT JOIN listed USING (name)
GROUP BY window_start, sex
