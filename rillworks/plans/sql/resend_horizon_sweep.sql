WITH repeated AS (
    SELECT feed, min(arrived_at) AS first_at, max(arrived_at) AS last_at
    FROM split_lines
    WHERE feed <> 'age_lines' AND line IS NOT NULL
    GROUP BY feed, line
    HAVING count(*) > 1
)
SELECT feed, horizon_seconds, count(*) AS repeated_texts,
    count(*) FILTER (last_at <= first_at + to_seconds(horizon_seconds)) AS covered_texts
FROM (SELECT *, unnest([10, 60, 600, 3600]) AS horizon_seconds FROM repeated)
GROUP BY feed, horizon_seconds
