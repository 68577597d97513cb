WITH steps AS (
    SELECT topic, partition_no, offset_no, count(*) AS copies,
        offset_no - 1 - lag(offset_no, 1, offset_no - 1)
            OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS gap
    FROM topic_records
    GROUP BY topic, partition_no, offset_no
)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) AS records, sum(copies - 1)::BIGINT AS redelivered_rows,
    count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap
FROM steps
GROUP BY topic, partition_no
