SELECT topic, partition_no, offset_no, record_key, record_value
FROM records
WINDOW log AS (PARTITION BY topic, partition_no)
QUALIFY offset_no - min(offset_no) OVER log > max(offset_no) OVER log - offset_no
