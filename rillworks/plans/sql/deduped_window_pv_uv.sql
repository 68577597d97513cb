SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS pv, count(DISTINCT uid) AS uv
FROM (
    SELECT DISTINCT uid, word, ts, date_trunc('minute', ts) AS window_start
    FROM marked_visits
    WHERE NOT late AND window_start + INTERVAL 1 MINUTE <= final_mark
)
GROUP BY window_start
