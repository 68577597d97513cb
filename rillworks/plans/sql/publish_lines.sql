SELECT 'chat-text' AS topic, NULL::VARCHAR AS record_key, line AS record_value,
    strlen(line)::INTEGER AS value_bytes
FROM text_lines
WHERE line IS NOT NULL
