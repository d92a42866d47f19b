WITH key_values (table_name, key_1, key_2, key_3) AS (
    SELECT 'stored_monthly_attrs', client_id::TEXT, attribute_id::TEXT, report_dt
    FROM stored_monthly_attrs
    UNION ALL SELECT 'dim_attributes_history', source_id::TEXT, attribute_name, start_date::TEXT
    FROM dim_attributes_history
    UNION ALL SELECT 'client_cards_daily', id, row_actual_from, NULL FROM client_cards_daily
    UNION ALL SELECT 'credit_cards_info', id, report_dt, NULL FROM credit_cards_info
    UNION ALL SELECT 'deb_cards_info', id, report_dt, NULL FROM deb_cards_info
)
SELECT *, count(*) AS row_count FROM key_values GROUP BY ALL HAVING count(*) > 1
