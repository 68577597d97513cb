WITH decoded AS (
    SELECT *, try(decode(record_value)::JSON) AS json,
        CASE WHEN json_type(json, '$.mode') = 'VARCHAR' THEN json ->> '$.mode' END AS mode,
        CASE WHEN json_type(json, '$.charge') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json ->> '$.charge' AS INTEGER) END AS charge
    FROM (SELECT DISTINCT * FROM topic_records WHERE topic = 'device-state')
),
messages AS (
    SELECT *, lead(record_ts) OVER device AS next_ts,
        mode IS DISTINCT FROM lag(mode) OVER device AS opens_run
    FROM decoded
    WHERE record_key IS NOT NULL
        AND (record_value IS NULL OR mode IS NOT NULL AND charge IS NOT NULL)
    WINDOW device AS (PARTITION BY partition_no, record_key ORDER BY offset_no)
),
numbered AS (
    SELECT *, count_if(opens_run) OVER (PARTITION BY partition_no, record_key ORDER BY offset_no)
        AS run_no
    FROM messages
)
SELECT partition_no, coalesce(repaired, try(decode(record_key))) AS device_key, mode,
    min(offset_no) AS first_offset, arg_min(record_ts, offset_no) AS valid_from,
    arg_max_null(next_ts, offset_no) AS valid_to, count(*) AS readings,
    arg_max(charge, offset_no) AS last_charge
FROM numbered LEFT JOIN repaired_bytes ON bytes = record_key
WHERE mode IS NOT NULL
GROUP BY partition_no, record_key, repaired, run_no, mode
