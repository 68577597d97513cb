SELECT uid, word, ts, min(batch_hour) AS batch_hour
FROM marked_visits
WHERE NOT late
GROUP BY uid, word, ts
