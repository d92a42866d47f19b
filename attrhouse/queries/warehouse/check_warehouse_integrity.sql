-- A fresh build breaks only one constraint: the sources' loading ids are not those of the log.
SELECT if(source_id = 1, 'client_daily_attrs_scd2', 'client_monthly_attrs_scd1') AS table_name,
    'row_loading_id' AS column_name, 'orphan' AS problem, count(*) AS row_count
FROM winner_values WHERE row_loading_id NOT BETWEEN 1 AND (SELECT count(*) FROM slices)
GROUP BY ALL
