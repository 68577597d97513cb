SELECT date_trunc('hour', arrived_at) AS hour_start,
    count(DISTINCT minute(arrived_at) // 10) AS batches, count(*) AS line_count,
    coalesce(sum(strlen(line)), 0)::BIGINT AS line_bytes,
    max(arrived_at) < max(max(arrived_at)) OVER () AS compacted
FROM text_lines
GROUP BY 1
