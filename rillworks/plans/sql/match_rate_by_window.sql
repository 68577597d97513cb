WITH waits AS (
    SELECT sex_line_id AS line_id, min(epoch_us(ts2) - epoch_us(ts1)) AS wait
    FROM pairs GROUP BY sex_line_id
)
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS sex_events,
    count(wait) AS matched_events, count(wait) / count(*) AS match_rate,
    sum(wait)::DOUBLE / 1e6 / count(wait) AS mean_wait_seconds
FROM sex_events LEFT JOIN waits USING (line_id)
GROUP BY window_start
