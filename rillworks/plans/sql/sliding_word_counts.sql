SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, word, count(*) AS cnt
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start, word
    FROM phrase_words
)
GROUP BY window_start, word
