SELECT window_end - INTERVAL 10 MINUTE AS window_start, window_end, word, count(*) AS cnt
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(unnest([5, 10])) AS window_end
    FROM phrase_words JOIN feed_marks USING (batch_hour)
    WHERE feed = 'phrase_lines'
)
WHERE (mark IS NULL OR window_end > mark) AND window_end <= final_mark
GROUP BY window_end, word
