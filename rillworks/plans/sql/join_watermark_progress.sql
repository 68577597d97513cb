-- Without the column query_id, which differs from run to run.
SELECT 'join_stream' AS query_name, batch_hour, count(*) AS input_lines,
    count(*) FILTER (ts <= mark) AS late_lines,
    strftime(mark AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d %H:%M:%S')
        AS watermark_local,
    CASE WHEN sex_before < age_before THEN 'sex_event_lines'
         WHEN sex_before > age_before THEN 'age_event_lines'
         WHEN sex_before = age_before THEN 'both' END AS slowest_feed
FROM person_lines JOIN join_marks USING (batch_hour)
GROUP BY batch_hour, mark, sex_before, age_before
