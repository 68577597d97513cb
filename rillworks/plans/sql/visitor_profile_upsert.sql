SELECT uid, min(ts) AS first_ts, first(word ORDER BY ts, line_id) AS first_word,
    max(ts) AS last_ts, last(word ORDER BY ts, line_id) AS last_word, count(*) AS visits
FROM visits
GROUP BY uid
