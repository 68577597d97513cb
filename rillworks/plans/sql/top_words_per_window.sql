SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::INTEGER AS place,
    word, count(*) AS pv
FROM (SELECT time_bucket(INTERVAL 2 MINUTE, ts) AS window_start, word FROM word_events)
GROUP BY window_start, word
QUALIFY place <= 10
