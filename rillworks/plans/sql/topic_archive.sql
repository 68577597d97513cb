SELECT topic, date_trunc('hour', record_ts) AS record_hour, count(*) AS records,
    count(*) - count(record_key) AS null_keys, count(*) - count(record_value) AS null_values,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM topic_records)
GROUP BY topic, record_hour
