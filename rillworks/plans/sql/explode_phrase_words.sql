SELECT line_id, word_no::INTEGER AS word_no, word, ts FROM phrase_words
