SELECT name, count(*) AS line_count,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM ages ANTI JOIN listed USING (name)
GROUP BY name
