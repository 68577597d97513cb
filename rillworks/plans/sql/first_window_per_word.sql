SELECT word, window_start, count(*) AS cnt
FROM minute_events
WHERE closed AND NOT late
GROUP BY word, window_start
QUALIFY window_start = min(window_start) OVER (PARTITION BY word)
