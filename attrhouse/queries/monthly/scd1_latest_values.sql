SELECT id, attribute_name, attribute_value, report_dt, row_update_dtime
FROM monthly_values
QUALIFY report_dt = max(report_dt) OVER (PARTITION BY id, attribute_name)
