SELECT source_id, arrival_seq, (first_attribute + unnest(range(len(names))))::INT AS attribute_id,
    unnest(names) AS attribute_name, client_id, unnest(texts) AS attribute_value,
    report_dt, row_actual_from, row_actual_to,
    row_update_dtime, loading_id AS row_loading_id, row_hash_val
FROM feed_rows LEFT JOIN client_keys USING (id)
