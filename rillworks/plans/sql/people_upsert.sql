WITH latest AS (
    SELECT * FROM sex_events
    QUALIFY 1 = row_number() OVER (PARTITION BY name ORDER BY ts DESC, line_id DESC)
)
SELECT name AS person_name, coalesce(latest.sex, listed.sex) AS sex, ts AS updated_ts,
    CASE WHEN ts IS NULL THEN 'unchanged' WHEN listed.name IS NULL THEN 'inserted'
         ELSE 'updated' END AS outcome
FROM listed FULL JOIN latest USING (name)
