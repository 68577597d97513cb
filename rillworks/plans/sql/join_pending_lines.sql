SELECT feed, line_id, name, ts, count(*) FILTER (NOT pair_members.late) AS partners
FROM person_events LEFT JOIN pair_members USING (feed, line_id)
WHERE NOT person_events.late AND NOT expired
GROUP BY ALL
