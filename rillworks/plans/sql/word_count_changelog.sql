SELECT batch_hour, word, (sum(count(*)) OVER (PARTITION BY word ORDER BY batch_hour))::BIGINT AS cnt
FROM (SELECT date_trunc('hour', arrived_at) AS batch_hour, word FROM text_words)
GROUP BY batch_hour, word
