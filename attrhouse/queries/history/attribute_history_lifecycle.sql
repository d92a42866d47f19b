-- Walks through each attribute's requests one by one; open_since is the start of its current row.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_id, attribute_name ORDER BY effective_dt, change_id) AS step
    FROM (SELECT DISTINCT * FROM attribute_requests)
    WHERE source_id IS NOT NULL AND effective_dt IS NOT NULL AND length(attribute_name) <= 255
      AND change_kind IN ('add', 'retire')
),
walk (source_id, attribute_name, step, open_since, was_open_since, day) AS (
    SELECT source_id, attribute_name, 0::BIGINT, NULL::DATE, NULL::DATE, NULL::DATE
    FROM steps WHERE step = 1
    UNION ALL
    SELECT source_id, attribute_name, steps.step,
        CASE WHEN change_kind = 'add' THEN coalesce(open_since, effective_dt)
             WHEN open_since = effective_dt THEN open_since END,
        open_since, effective_dt
    FROM walk JOIN steps USING (source_id, attribute_name) WHERE steps.step = walk.step + 1
)
SELECT source_id, attribute_name, was_open_since AS start_date, day - 1 AS end_date,
    0 AS is_current, 1 AS is_deleted
FROM walk WHERE open_since IS NULL AND was_open_since IS NOT NULL
UNION ALL
SELECT source_id, attribute_name, open_since, DATE '9999-12-31', 1, 0 FROM walk
QUALIFY step = max(step) OVER (PARTITION BY source_id, attribute_name) AND open_since IS NOT NULL
