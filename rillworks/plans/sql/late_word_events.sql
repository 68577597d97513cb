SELECT line_id, ts AS event_time, word, window_start, batch_hour FROM minute_events WHERE late
