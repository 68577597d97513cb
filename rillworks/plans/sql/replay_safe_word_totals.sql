SELECT word, count(*) AS pv, max(batch_hour) AS last_batch_hour FROM word_events GROUP BY word
