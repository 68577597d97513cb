SELECT word, count(*) AS cnt FROM delivered_words WHERE topic = 'chat-text' GROUP BY word
