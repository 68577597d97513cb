SELECT batch_hour, late_lines, new_uids, lines - late_lines - new_uids AS duplicate_lines,
    (sum(new_uids) OVER (ORDER BY batch_hour))::BIGINT AS known_uids
FROM (
    SELECT batch_hour, count(*) AS lines, count(*) FILTER (late) AS late_lines,
        count(DISTINCT uid) FILTER (batch_hour = known_since) AS new_uids
    FROM (
        SELECT *, min(batch_hour) FILTER (NOT late) OVER (PARTITION BY uid) AS known_since
        FROM marked_visits
    )
    GROUP BY batch_hour
)
