SELECT feed, batch_hour, count(*) AS input_lines, count(reason) AS malformed_lines,
    arg_min(line_id, place) FILTER (reason IS NOT NULL) AS first_bad_line_id,
    coalesce(min(place) FILTER (reason IS NOT NULL) - 1, count(*)) AS lines_before,
    count(reason) = 0 AS passed
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY feed, batch_hour ORDER BY arrived_at, line_id) AS place
    FROM checked_lines
)
GROUP BY feed, batch_hour
