SELECT line_id, uid, word, ts FROM visits
