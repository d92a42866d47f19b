SELECT 'dim_sources' AS table_name, count(*) AS row_count FROM source_registry
UNION ALL SELECT 'dim_attributes', count(*) FROM (
    SELECT source_id, attribute_name FROM attribute_catalog
    UNION SELECT source_id, column_name FROM information_schema.columns
    JOIN (VALUES (1, 'client_cards_daily'), (2, 'credit_cards_info'), (3, 'deb_cards_info'))
        AS feeds (source_id, table_name) USING (table_name)
    WHERE column_name NOT IN ('arrival_seq', 'id', 'row_update_dtime', 'loading_id', 'row_hash_val',
        'report_dt', 'row_actual_from', 'row_actual_to')
)
UNION ALL SELECT 'load_log', count(*) FROM slices
UNION ALL SELECT 'client_monthly_attrs_scd1', count(*) FROM monthly_values
UNION ALL SELECT 'client_daily_attrs_scd2', count(*) FROM winner_values WHERE source_id = 1
