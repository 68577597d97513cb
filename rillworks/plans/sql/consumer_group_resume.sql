SELECT partition_no, offset_no, record_key, record_value
FROM records JOIN positions USING (topic, partition_no)
WHERE group_name = 'archiver' AND topic = 'chat-text' AND offset_no >= next_offset
