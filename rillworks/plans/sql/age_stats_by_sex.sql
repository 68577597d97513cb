SELECT sex, floor(age / 10)::INTEGER AS age_decade, count(*) AS line_count,
    count(DISTINCT name) AS distinct_names, avg(age) AS mean_age
FROM ages LEFT JOIN listed USING (name)
GROUP BY ALL
