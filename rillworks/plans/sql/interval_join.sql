SELECT sex_line_id, name AS name1, sex, ts1, age_line_id, name AS name2, age, ts2
FROM pairs
WHERE NOT late
