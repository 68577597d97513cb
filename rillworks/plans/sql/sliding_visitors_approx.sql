SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS pv, count(DISTINCT uid) AS uv
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start, uid
    FROM visits
)
GROUP BY window_start
