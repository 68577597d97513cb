-- Every visit that may stand for its user; the plan returns one of them per user.
SELECT uid, word, ts, batch_hour
FROM marked_visits
WHERE NOT late
QUALIFY batch_hour = min(batch_hour) OVER (PARTITION BY uid)
