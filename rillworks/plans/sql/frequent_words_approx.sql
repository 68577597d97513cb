-- The exact count of every word, of which the plan reports the frequent ones.
SELECT word, count(*) AS cnt, (sum(count(*)) OVER ())::BIGINT AS total_words
FROM text_words
WHERE word <> ''
GROUP BY word
