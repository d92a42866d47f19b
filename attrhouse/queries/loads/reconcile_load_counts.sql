WITH delivered AS (
    SELECT source_id, loading_id, count(*) AS found
    FROM feed_rows WHERE loading_id IS NOT NULL GROUP BY ALL
),
reported AS (
    FROM attempts WHERE load_status = 'success' AND source_id IN (1, 2, 3)
    QUALIFY row_number() OVER (
        PARTITION BY source_id, loading_id ORDER BY load_start_dtime DESC, attempt_id DESC) = 1
)
SELECT source_id, loading_id, coalesce(found, 0) AS feed_rows, rows_loaded AS reported_rows,
    CASE WHEN attempt_id IS NULL THEN 'unlogged' WHEN found IS NULL THEN 'no_rows'
         WHEN found = rows_loaded THEN 'match' ELSE 'mismatch' END AS status
FROM delivered FULL JOIN reported USING (source_id, loading_id)
