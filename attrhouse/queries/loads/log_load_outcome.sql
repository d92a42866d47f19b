SELECT (SELECT count(*) FROM slices) + row_number() OVER (ORDER BY load_start_dtime, attempt_id)
        AS load_id,
    source_id, source_report_dt, load_start_dtime, load_end_dtime, target_table,
    load_status, rows_loaded, error_message
FROM attempts LEFT JOIN source_registry USING (source_id)
WHERE load_status IN ('success', 'failed')
