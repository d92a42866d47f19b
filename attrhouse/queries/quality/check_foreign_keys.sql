WITH missing (child_table, child_column, orphan_value) AS (
    SELECT 'stored_monthly_attrs', 'source_id', source_id
    FROM stored_monthly_attrs ANTI JOIN source_registry USING (source_id)
    UNION ALL SELECT 'load_attempts', 'source_id', source_id
    FROM load_attempts ANTI JOIN source_registry USING (source_id)
    UNION ALL SELECT 'dim_attributes_history', 'source_id', source_id
    FROM dim_attributes_history ANTI JOIN source_registry USING (source_id)
    UNION ALL SELECT 'stored_monthly_attrs', 'client_id', client_id
    FROM stored_monthly_attrs ANTI JOIN stored_client_keys USING (client_id)
    UNION ALL SELECT 'stored_monthly_attrs', 'attribute_id', attribute_id
    FROM stored_monthly_attrs WHERE attribute_id NOT BETWEEN 1 AND (SELECT count(*)
    FROM registered_names)
    UNION ALL SELECT 'stored_monthly_attrs', 'row_loading_id', row_loading_id
    FROM stored_monthly_attrs ANTI JOIN load_attempts ON loading_id = row_loading_id
    UNION ALL SELECT ['client_cards_daily', 'credit_cards_info', 'deb_cards_info'][source_id],
        'loading_id', loading_id
    FROM feed_rows ANTI JOIN load_attempts USING (loading_id)
)
SELECT *, count(*) AS row_count FROM missing WHERE orphan_value IS NOT NULL GROUP BY ALL
