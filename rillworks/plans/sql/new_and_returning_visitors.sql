WITH presence AS (
    SELECT *, window_start = min(window_start) OVER (PARTITION BY uid) AS debut
    FROM (SELECT DISTINCT uid, time_bucket(INTERVAL 2 MINUTE, ts) AS window_start FROM visits)
)
SELECT window_start, count(*) AS uv, count(*) FILTER (debut) AS new_uv,
    count(*) FILTER (NOT debut) AS returning_uv,
    (sum(new_uv) OVER (ORDER BY window_start))::BIGINT AS total_uv
FROM presence
GROUP BY window_start
