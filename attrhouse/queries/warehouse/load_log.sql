-- All columns but the run time.
SELECT row_number() OVER (ORDER BY source_id, slice_value NULLS LAST) AS load_id, source_id,
    slice_value AS source_report_dt,
    if(source_id = 1, 'client_daily_attrs_scd2', 'client_monthly_attrs_scd1') AS target_table,
    'success' AS load_status, row_count AS rows_loaded, NULL::TEXT AS error_message
FROM slices
