SELECT region_code, account_id, (sum(val) FILTER (archived))::BIGINT AS previous_sum,
    sum(val)::BIGINT AS sum_val,
    CASE WHEN bool_and(archived) THEN 'unchanged' WHEN bool_or(archived) THEN 'updated'
         ELSE 'inserted' END AS outcome
FROM (
    SELECT *, false AS archived FROM region_values
    UNION ALL SELECT *, true FROM region_values_archive
)
GROUP BY region_code, account_id
