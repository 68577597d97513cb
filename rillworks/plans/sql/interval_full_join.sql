SELECT * EXCLUDE (late) FROM pairs WHERE NOT late
UNION ALL
SELECT line_id, NULL, name, sex, ts, NULL, NULL FROM lonely_events WHERE feed = 'sex_event_lines'
UNION ALL
SELECT NULL, line_id, name, NULL, NULL, age, ts FROM lonely_events WHERE feed = 'age_event_lines'
