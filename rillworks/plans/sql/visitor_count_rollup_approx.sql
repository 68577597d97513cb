SELECT grain, date_trunc(grain, ts) AS period_start, count(*) AS pv, count(DISTINCT uid) AS uv
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM visits)
GROUP BY ALL
