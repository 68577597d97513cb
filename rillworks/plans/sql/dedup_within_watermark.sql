WITH RECURSIVE firsts AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY batch_hour) AS turn
    FROM (
        SELECT * FROM marked_visits WHERE NOT late
        QUALIFY 1 = row_number() OVER (PARTITION BY uid, batch_hour ORDER BY arrived_at, line_id)
    )
),
walk(uid, turn, kept_id, kept_ts) AS (
    SELECT uid, turn, line_id, ts FROM firsts WHERE turn = 1
    UNION ALL
    SELECT firsts.uid, firsts.turn,
        if(mark >= kept_ts + INTERVAL 1 MINUTE, line_id, kept_id),
        if(mark >= kept_ts + INTERVAL 1 MINUTE, ts, kept_ts)
    FROM walk JOIN firsts ON firsts.uid = walk.uid AND firsts.turn = walk.turn + 1
)
SELECT line_id, uid, word, ts, batch_hour FROM firsts WHERE line_id IN (SELECT kept_id FROM walk)
