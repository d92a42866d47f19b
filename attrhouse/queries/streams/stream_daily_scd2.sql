SELECT id, attribute_id, attribute_value, row_actual_from, row_actual_to, source_id,
    row_update_dtime, row_loading_id, row_hash_val
FROM winner_values WHERE source_id = 1
