SELECT row_number() OVER (ORDER BY window_start) AS row_no,
    window_start, window_start + INTERVAL 2 MINUTE AS window_end,
    count(*) AS pv, count(DISTINCT word) AS uv
FROM (SELECT time_bucket(INTERVAL 2 MINUTE, ts) AS window_start, word FROM loose_word_events)
WHERE window_start IS NOT NULL
GROUP BY window_start
