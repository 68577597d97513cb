SELECT feed,
    (row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, sender))::INTEGER AS place,
    sender, count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM (SELECT feed, fields[1] AS sender FROM good_lines)
WHERE feed IN ('visit_lines', 'age_lines', 'sex_event_lines', 'age_event_lines')
GROUP BY feed, sender
QUALIFY place <= 10
