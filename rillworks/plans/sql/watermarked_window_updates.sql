WITH kept AS (SELECT * FROM minute_events WHERE NOT late)
SELECT changed.batch_hour, changed.window_start, count(*) AS pv, count(DISTINCT word) AS uv
FROM (SELECT DISTINCT batch_hour, window_start FROM kept) changed
JOIN kept ON kept.window_start = changed.window_start AND kept.batch_hour <= changed.batch_hour
GROUP BY ALL
