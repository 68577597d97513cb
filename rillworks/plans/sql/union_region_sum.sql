SELECT region_code, account_id, sum(val)::BIGINT AS sum_val
FROM (SELECT * FROM region_values UNION ALL SELECT * FROM region_values_archive)
GROUP BY region_code, account_id
