SELECT line_id, name, age, sex FROM ages LEFT JOIN people ON person_name = name
