WITH extended_keys AS (
    SELECT raw_client_id AS id, client_id FROM stored_client_keys
    UNION ALL
    SELECT id,
        (SELECT coalesce(max(client_id), 0) FROM stored_client_keys)
            + row_number() OVER (ORDER BY id)
    FROM (SELECT id FROM monthly_values EXCEPT SELECT raw_client_id FROM stored_client_keys)
),
updates AS (
    SELECT client_id, attribute_id, report_dt, attribute_value, source_id,
        row_update_dtime, row_loading_id, row_hash_val
    FROM monthly_values JOIN extended_keys USING (id)
)
FROM updates
UNION ALL
FROM stored_monthly_attrs ANTI JOIN updates USING (client_id, attribute_id, report_dt)
