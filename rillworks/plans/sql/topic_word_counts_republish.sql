SELECT 'word-totals' AS topic, batch_hour, word AS record_key,
    (sum(count(*)) OVER (PARTITION BY word ORDER BY batch_hour))::VARCHAR AS record_value
FROM (
    SELECT date_trunc('hour', record_ts) AS batch_hour, word
    FROM delivered_words WHERE topic = 'search-text'
)
GROUP BY batch_hour, word
