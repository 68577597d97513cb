SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    list(word ORDER BY word) AS words_list, count(*) AS word_count
FROM (SELECT DISTINCT date_trunc('minute', arrived_at) AS window_start, word FROM text_words)
GROUP BY window_start
