-- The two person feeds under their shared watermark, and all pairs between them.
person_lines AS (
    SELECT feed, line_id, batch_hour, fields[1] AS name, fields[2] AS sex, age,
        CASE WHEN reason IS NULL THEN ts END AS ts
    FROM checked_lines WHERE feed IN ('sex_event_lines', 'age_event_lines')
),
person_hours AS (
    SELECT batch_hour,
        max(sex_ts) OVER earlier AS sex_before, max(age_ts) OVER earlier AS age_before,
        max(sex_ts) OVER () AS sex_overall, max(age_ts) OVER () AS age_overall
    FROM (
        SELECT batch_hour,
            max(ts) FILTER (feed = 'sex_event_lines') AS sex_ts,
            max(ts) FILTER (feed = 'age_event_lines') AS age_ts
        FROM person_lines GROUP BY batch_hour
    )
    WINDOW earlier AS (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
join_marks AS (
    SELECT *,
        CASE WHEN sex_before <= age_before THEN sex_before
             WHEN sex_before > age_before THEN age_before END - INTERVAL 1 MINUTE AS mark,
        CASE WHEN sex_overall <= age_overall THEN sex_overall
             WHEN sex_overall > age_overall THEN age_overall END - INTERVAL 1 MINUTE AS final_mark
    FROM person_hours
),
person_events AS (
    SELECT person_lines.*, coalesce(ts <= mark, false) AS late,
        coalesce(if(feed = 'sex_event_lines', ts + INTERVAL 10 MINUTE, ts) < final_mark, false)
            AS expired
    FROM person_lines JOIN join_marks USING (batch_hour) WHERE ts IS NOT NULL
),
sex_events AS (SELECT * FROM person_events WHERE feed = 'sex_event_lines'),
age_events AS (SELECT * FROM person_events WHERE feed = 'age_event_lines'),
pairs AS (
    SELECT s.line_id AS sex_line_id, a.line_id AS age_line_id, s.name, s.sex, s.ts AS ts1,
        a.age, a.ts AS ts2, s.late OR a.late AS late
    FROM sex_events s JOIN age_events a
        ON s.name = a.name AND a.ts BETWEEN s.ts AND s.ts + INTERVAL 10 MINUTE
),
pair_members AS (
    SELECT 'sex_event_lines' AS feed, sex_line_id AS line_id, late FROM pairs
    UNION ALL SELECT 'age_event_lines', age_line_id, late FROM pairs
),
lonely_events AS (
    SELECT * FROM person_events
    ANTI JOIN (SELECT feed, line_id FROM pair_members WHERE NOT late) USING (feed, line_id)
    WHERE expired AND NOT late
)
