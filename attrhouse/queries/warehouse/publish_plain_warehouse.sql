WITH staged AS (
    SELECT 'after' AS stage, * FROM feed_rows
    UNION ALL SELECT 'before', * FROM feed_rows
    WHERE if(source_id = 1, slice_value IN ('2023-04-03', '9999-12-31'),
        slice_value IN ('2023-02-28', '2023-03-31'))
),
wide_rows AS (
    SELECT stage, id, source_id, period,
        max(if(period IN (FROM real_dates) AND slice_value IN (FROM real_dates), len(names), 0)) AS facts
    FROM staged WHERE id IS NOT NULL GROUP BY ALL
)
SELECT stage, id AS raw_client_id, row_number() OVER (PARTITION BY stage ORDER BY id) AS client_id,
    sum(if(source_id > 1, facts, 0))::BIGINT AS monthly_rows,
    sum(if(source_id = 1, facts, 0))::BIGINT AS daily_rows
FROM wide_rows GROUP BY stage, id
