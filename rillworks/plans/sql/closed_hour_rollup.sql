WITH minutes AS (
    SELECT date_trunc('hour', window_start) AS hour_start, window_start, count(*) AS views
    FROM minute_events WHERE NOT late GROUP BY ALL
)
SELECT hour_start, sum(views)::BIGINT AS pv, count(*) AS active_minutes, max(views) AS peak_pv,
    first(window_start ORDER BY views DESC, window_start) AS peak_minute
FROM minutes
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(ts) - INTERVAL 1 MINUTE FROM word_events)
GROUP BY hour_start
