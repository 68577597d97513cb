SELECT sex_line_id, name, ts1, age_line_id, age, ts2,
    count(*) OVER (PARTITION BY sex_line_id) AS partners
FROM pairs
QUALIFY 1 = row_number() OVER (PARTITION BY sex_line_id ORDER BY ts2, age_line_id)
