SELECT topic, partition_no, offset_no, record_key, record_value, record_ts
FROM records
WHERE key_bytes IS NOT NULL
QUALIFY offset_no = max(offset_no) OVER (PARTITION BY topic, partition_no, key_bytes)
    AND record_value IS NOT NULL
