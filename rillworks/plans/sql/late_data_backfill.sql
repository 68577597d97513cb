SELECT window_start, count(*) FILTER (NOT late) AS streamed_pv, count(*) FILTER (late) AS late_pv,
    count(*) AS pv,
    CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'unchanged' END
        AS outcome
FROM minute_events
WHERE closed
GROUP BY window_start
