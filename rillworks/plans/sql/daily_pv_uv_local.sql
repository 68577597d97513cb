SELECT (ts AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai')::DATE AS local_date, event_type,
    count(*) AS pv, count(DISTINCT user_id) AS uv
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
