SELECT id, source_id, attribute_name, attribute_value, coalesce(report_dt, row_actual_from) AS since
FROM winner_values
WHERE report_dt = '2023-03-31' OR '2023-03-31' BETWEEN row_actual_from AND slice_value
QUALIFY since = max(since) OVER (PARTITION BY id, attribute_id)
