SELECT feed, line_id, name, ts, batch_hour, count(pair_members.line_id) AS lost_matches
FROM person_events LEFT JOIN pair_members USING (feed, line_id)
WHERE person_events.late
GROUP BY ALL
