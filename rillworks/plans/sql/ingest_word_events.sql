SELECT line_id, ts AS event_time, ts::DATE AS event_date, word FROM word_events
