-- Records as text. The pattern cuts hex digits into UTF-8 sequences, whole or broken off.
repaired_bytes AS (
    SELECT bytes, string_agg(coalesce(try(decode(unhex(piece))), chr(65533)), '' ORDER BY place)
        AS repaired
    FROM (
        SELECT bytes, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (
            SELECT bytes, regexp_extract_all(hex(bytes),
                '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..') AS pieces
            FROM (SELECT DISTINCT unnest([record_key, record_value]) AS bytes FROM topic_records)
            WHERE try(decode(bytes)) IS NULL
        )
    )
    GROUP BY bytes
),
deliveries AS (
    SELECT topic, partition_no, offset_no, record_ts, record_key AS key_bytes,
        coalesce(k.repaired, try(decode(record_key))) AS record_key,
        coalesce(v.repaired, try(decode(record_value))) AS record_value
    FROM topic_records
    LEFT JOIN repaired_bytes k ON k.bytes = record_key
    LEFT JOIN repaired_bytes v ON v.bytes = record_value
),
records AS (SELECT DISTINCT * FROM deliveries),
delivered_words AS (
    SELECT topic, record_ts, delivery_no,
        unnest(regexp_split_to_array(regexp_replace(record_value, '\W+$', ''), '\W+')) AS word
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, partition_no, offset_no) AS delivery_no
        FROM deliveries
    )
    WHERE NOT regexp_full_match(record_value, '\W+')
),
positions AS (
    SELECT group_name, topic, partition_no, next_offset FROM offset_commits
    QUALIFY 1 = row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, commit_id DESC)
)
