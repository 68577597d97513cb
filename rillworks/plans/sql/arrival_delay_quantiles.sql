-- All delays in rising order, from which the plan's quantiles must come.
SELECT feed, batch_hour, list_sort(list((epoch_us(arrived_at) - epoch_us(ts)) / 1e6)) AS delays
FROM good_lines
WHERE ts IS NOT NULL
GROUP BY feed, batch_hour
