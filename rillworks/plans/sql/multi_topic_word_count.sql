SELECT topic, word, count(*) AS cnt
FROM delivered_words
WHERE topic IN ('chat-text', 'search-text') AND delivery_no = 1
GROUP BY topic, word
