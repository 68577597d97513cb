WITH gaps AS (
    SELECT *, ts - INTERVAL 5 MINUTE > lag(ts) OVER (PARTITION BY uid ORDER BY ts) AS after_pause
    FROM visits
)
SELECT uid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS visits,
    count(DISTINCT word) AS distinct_words
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY uid ORDER BY ts) AS session_no
    FROM gaps
)
GROUP BY uid, session_no
