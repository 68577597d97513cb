SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS pv, count(DISTINCT word) AS uv
FROM minute_events
WHERE closed AND NOT late
GROUP BY window_start
