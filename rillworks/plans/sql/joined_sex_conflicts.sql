SELECT sex_line_id, age_line_id, name, age, pairs.sex AS stated_sex, listed.sex AS listed_sex
FROM pairs JOIN listed USING (name)
WHERE listed.sex IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM people WHERE person_name = name AND people.sex = pairs.sex)
