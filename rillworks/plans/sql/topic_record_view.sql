SELECT record_key, record_value, offset_no, partition_no FROM deliveries WHERE topic = 'chat-text'
