SELECT id, source_id, attribute_name, version.attribute_value, row_actual_from, row_actual_to,
    count(*) AS observed_days, max(observed_dt) AS last_seen_dt
FROM observed_versions AS version JOIN observed_days USING (id, source_id, attribute_name)
WHERE observed_dt::TEXT BETWEEN row_actual_from AND row_actual_to
GROUP BY ALL
