SELECT name AS name1, sex, ts1, name AS name2, age, ts2 FROM pairs WHERE NOT late
