WITH arrivals AS (
    SELECT feed, arrived_at FROM split_lines
    UNION ALL SELECT 'text_lines', arrived_at FROM text_lines
)
SELECT feed, lag(arrived_at) OVER (PARTITION BY feed ORDER BY arrived_at) AS silent_from,
    arrived_at AS silent_until,
    (epoch_us(arrived_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (
    FROM arrivals
    UNION ALL
    SELECT feed, unnest((SELECT [min(arrived_at), max(arrived_at)] FROM arrivals))
    FROM (SELECT feed FROM feed_layouts UNION ALL SELECT 'text_lines')
)
QUALIFY silent_seconds > 300
