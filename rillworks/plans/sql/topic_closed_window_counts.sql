WITH split AS (
    SELECT record_ts, date_trunc('hour', record_ts) AS batch_hour,
        [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR field IN string_split(rtrim(record_value, ','), ',')] AS fields
    FROM records WHERE topic = 'word-events'
),
accepted AS (
    SELECT batch_hour, try_cast(fields[1] AS TIMESTAMP) AS ts, fields[2] AS word,
        date_trunc('minute', ts) AS window_start
    FROM split
    WHERE len(fields) = 2 AND ts <= record_ts + INTERVAL 1 MINUTE AND fields[1] NOT LIKE '0000%'
        AND regexp_full_match(
            fields[1], '\d{4}-\d\d?-\d\d? ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
),
marked AS (
    SELECT *, max(ts) OVER () - INTERVAL 1 MINUTE AS final_mark,
        max(ts) OVER (ORDER BY batch_hour
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING)
        - INTERVAL 1 MINUTE AS mark
    FROM accepted
)
SELECT window_start, count(*) AS pv, count(DISTINCT word) AS uv
FROM marked
WHERE (mark IS NULL OR window_start + INTERVAL 1 MINUTE > mark)
    AND window_start + INTERVAL 1 MINUTE <= final_mark
GROUP BY window_start
