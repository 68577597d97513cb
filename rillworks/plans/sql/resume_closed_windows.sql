SELECT window_start, count(*) AS pv,
    (SELECT min(batch_hour) FROM word_events WHERE ts >= window_start + INTERVAL 2 MINUTE)
        AS run_hour
FROM minute_events
WHERE closed AND NOT late
GROUP BY window_start
