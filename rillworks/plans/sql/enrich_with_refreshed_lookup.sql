SELECT ages.line_id, ages.name, ages.age, coalesce(stated.sex, listed.sex) AS sex,
    CASE WHEN stated.sex IS NOT NULL THEN 'event' WHEN listed.sex IS NOT NULL THEN 'people'
         ELSE 'none' END AS sex_source
FROM ages
LEFT JOIN listed ON listed.name = ages.name
LEFT JOIN sex_events stated ON stated.name = ages.name AND stated.batch_hour < ages.batch_hour
QUALIFY 1 = row_number() OVER (
    PARTITION BY ages.line_id ORDER BY stated.ts DESC, stated.line_id DESC)
