SELECT *,
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared'
         ELSE 'changed' END AS change_kind
FROM (
    SELECT id, attribute_name, report_dt, lag(report_dt) OVER series AS previous_dt,
        lag(attribute_value) OVER series AS old_value, attribute_value AS new_value
    FROM monthly_values
    WINDOW series AS (PARTITION BY id, attribute_name ORDER BY report_dt)
)
WHERE previous_dt IS NOT NULL AND old_value IS DISTINCT FROM new_value
