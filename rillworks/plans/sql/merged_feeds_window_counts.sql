WITH merged AS (
    SELECT feed, batch_hour, ts, date_trunc('minute', ts) AS window_start
    FROM good_lines WHERE feed IN ('word_event_lines', 'visit_lines', 'phrase_lines')
),
greatest_before AS (
    SELECT cut, feed, max(ts) AS ts
    FROM (SELECT batch_hour AS cut FROM merged UNION SELECT 'infinity'::TIMESTAMP)
    JOIN merged ON batch_hour < cut
    GROUP BY cut, feed
),
marks AS (
    SELECT cut, min(ts) - INTERVAL 1 MINUTE AS mark
    FROM greatest_before GROUP BY cut HAVING count(*) = 3
)
SELECT window_start,
    count(*) FILTER (feed = 'word_event_lines') AS word_events,
    count(*) FILTER (feed = 'visit_lines') AS visits,
    count(*) FILTER (feed = 'phrase_lines') AS phrases
FROM merged LEFT JOIN marks ON cut = batch_hour
WHERE (mark IS NULL OR window_start + INTERVAL 1 MINUTE > mark)
    AND window_start + INTERVAL 1 MINUTE <= (SELECT mark FROM marks WHERE isinf(cut))
GROUP BY window_start
