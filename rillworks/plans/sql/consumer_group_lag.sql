SELECT group_name, topic, partition_no, next_offset, max(offset_no) + 1 AS end_offset,
    if(end_offset < next_offset, 0, end_offset - next_offset) AS offset_lag,
    count(DISTINCT offset_no) FILTER (offset_no >= next_offset) AS unread_records
FROM positions LEFT JOIN topic_records USING (topic, partition_no)
GROUP BY group_name, topic, partition_no, next_offset
