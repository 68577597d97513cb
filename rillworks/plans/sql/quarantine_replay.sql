SELECT feed, line_id, line, reason = 'bad_time' AND loose_ts IS NOT NULL AS recovered,
    CASE WHEN recovered THEN loose_ts END AS ts
FROM loose_lines
WHERE reason IS NOT NULL AND time_at IS NOT NULL
