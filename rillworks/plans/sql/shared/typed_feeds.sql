-- Every comma-separated line with its fields, and the well-formed lines of each feed.
feed_layouts(feed, width, age_at, time_at) AS (
    VALUES ('word_event_lines', 2, NULL, 1), ('phrase_lines', 2, NULL, 2),
           ('visit_lines', 3, NULL, 3), ('age_lines', 2, 2, NULL),
           ('sex_event_lines', 3, NULL, 3), ('age_event_lines', 3, 2, 3)
),
split_lines AS (
    SELECT *, string_split(rtrim(line, ','), ',') AS fields
    FROM (
        SELECT 'word_event_lines' AS feed, * FROM word_event_lines
        UNION ALL SELECT 'phrase_lines', * FROM phrase_lines
        UNION ALL SELECT 'visit_lines', * FROM visit_lines
        UNION ALL SELECT 'age_lines', * FROM age_lines
        UNION ALL SELECT 'sex_event_lines', * FROM sex_event_lines
        UNION ALL SELECT 'age_event_lines', * FROM age_event_lines
    ) JOIN feed_layouts USING (feed)
),
read_lines AS (
    SELECT *,
        regexp_replace(fields[time_at], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time_text,
        regexp_replace(fields[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed_second,
        CASE WHEN regexp_full_match(fields[age_at], '[+-]?[0-9]+')
            THEN try_cast(fields[age_at] AS INTEGER) END AS age,
        CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(
                time_text, '\d{4}-\d\d?-\d\d? ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
            THEN try_cast(time_text AS TIMESTAMP) END AS ts
    FROM split_lines
),
checked_lines AS (
    SELECT *, date_trunc('hour', arrived_at) AS batch_hour,
        CASE WHEN line IS NULL THEN 'null_line'
             WHEN len(fields) < width THEN 'field_count'
             WHEN len(fields) > width AND feed = 'word_event_lines' THEN 'field_count'
             WHEN age_at IS NOT NULL AND age IS NULL THEN 'bad_age'
             WHEN time_at IS NOT NULL AND ts IS NULL THEN 'bad_time' END AS reason
    FROM read_lines
),
good_lines AS (SELECT * FROM checked_lines WHERE reason IS NULL),
word_events AS (
    SELECT line_id, batch_hour, ts, trimmed_second AS word
    FROM good_lines WHERE feed = 'word_event_lines'
),
loose_lines AS (
    SELECT *,
        CASE WHEN time_text NOT LIKE '0000%'
            AND regexp_full_match(time_text, '\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3]):[0-5]\d'
                || '(:[0-5]\d(\.\d{1,9})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?)?)?')
        THEN try_cast(
                regexp_replace(time_text, '(:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)$', '\1') AS TIMESTAMP)
            - CASE WHEN regexp_matches(time_text, ':.*[+-]\d\d:\d\d$')
                THEN to_minutes((time_text[-6] || '1')::INT
                    * (60 * time_text[-5:-4]::INT + time_text[-2:]::INT))
                ELSE INTERVAL 0 MINUTE END
        END AS loose_ts
    FROM checked_lines
),
loose_word_events AS (
    SELECT trimmed_second AS word, loose_ts AS ts
    FROM loose_lines WHERE feed = 'word_event_lines' AND len(fields) = 2 AND loose_ts IS NOT NULL
),
phrases AS (
    SELECT line_id, batch_hour, ts, fields[1] AS words FROM good_lines WHERE feed = 'phrase_lines'
),
phrase_words AS (
    SELECT line_id, batch_hour, ts,
        unnest(pieces) AS word, generate_subscripts(pieces, 1) AS word_no
    FROM (SELECT *, string_split(rtrim(words, ' '), ' ') AS pieces FROM phrases)
    WHERE NOT regexp_full_match(words, ' +')
),
text_words AS (
    SELECT arrived_at, unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM text_lines WHERE NOT regexp_full_match(line, ' +')
),
visits AS (
    SELECT line_id, arrived_at, batch_hour, ts, fields[1] AS uid, fields[2] AS word
    FROM good_lines WHERE feed = 'visit_lines'
),
ages AS (
    SELECT line_id, arrived_at, batch_hour, fields[1] AS name, age
    FROM good_lines WHERE feed = 'age_lines'
),
listed AS (
    SELECT person_name AS name, min(sex) AS sex
    FROM people WHERE person_name IS NOT NULL GROUP BY ALL
)
