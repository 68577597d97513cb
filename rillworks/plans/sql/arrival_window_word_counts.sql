SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, word, count(*) AS cnt
FROM (SELECT date_trunc('minute', arrived_at) AS window_start, word FROM text_words)
GROUP BY window_start, word
