SELECT feed, line_id, fields[1] AS name,
    CASE WHEN feed = 'sex_event_lines' THEN fields[2] END AS sex, age, ts
FROM good_lines
WHERE feed IN ('age_lines', 'sex_event_lines', 'age_event_lines')
