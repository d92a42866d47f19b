WITH owed AS (
    SELECT source_id, source_name, update_frequency, day::DATE AS day
    FROM source_registry, generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS days (day)
    WHERE update_frequency = 'daily' OR update_frequency = 'monthly' AND day = last_day(day)
),
states AS (
    SELECT owed.*, count(attempt_id) AS tries, count(*) FILTER (load_status = 'success') > 0 AS loaded
    FROM owed
    LEFT JOIN attempts ON attempts.source_id = owed.source_id AND source_report_dt = day::TEXT
    GROUP BY ALL
),
runs AS (
    SELECT *, sum(loaded::INT) OVER (PARTITION BY source_id ORDER BY day) AS run FROM states
)
SELECT source_id, source_name, update_frequency, min(day) AS first_missing, max(day) AS last_missing,
    count(*) AS missing_slices, sum(tries)::BIGINT AS attempts
FROM runs WHERE NOT loaded GROUP BY source_id, source_name, update_frequency, run
