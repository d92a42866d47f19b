SELECT id, attribute_id, report_dt, attribute_value, source_id,
    row_update_dtime, row_loading_id, row_hash_val
FROM monthly_values
