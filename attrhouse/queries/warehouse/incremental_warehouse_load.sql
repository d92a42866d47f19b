-- All columns but the client key, which depends on where the runs are cut.
SELECT id, count(*) FILTER (source_id > 1) AS monthly_rows,
    count(*) FILTER (source_id = 1) AS daily_rows,
    count(*) FILTER (attribute_value IS NULL) AS null_values, max(row_update_dtime) AS last_update
FROM winner_values GROUP BY id
