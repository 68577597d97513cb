WITH counts AS (
    SELECT window_start, word, count(*) AS cnt
    FROM (
        SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start, word
        FROM phrase_words WHERE word <> ''
    )
    GROUP BY window_start, word
),
gains AS (
    SELECT later.*, coalesce(earlier.cnt, 0) AS previous_cnt, later.cnt - previous_cnt AS gain
    FROM counts later LEFT JOIN counts earlier ON later.word = earlier.word
        AND earlier.window_start = later.window_start - INTERVAL 10 MINUTE
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, word))::INTEGER AS place,
    word, cnt, previous_cnt, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 5
