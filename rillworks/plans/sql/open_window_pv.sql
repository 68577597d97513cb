SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS pv
FROM minute_events
WHERE NOT closed
GROUP BY window_start
