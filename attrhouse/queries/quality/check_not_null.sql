WITH cells (table_name, column_name, is_null) AS (
    SELECT 'stored_monthly_attrs', unnest(['client_id', 'attribute_id', 'report_dt']),
        unnest([client_id IS NULL, attribute_id IS NULL, report_dt IS NULL])
    FROM stored_monthly_attrs
    UNION ALL SELECT 'dim_attributes_history', unnest(['source_id', 'attribute_name',
        'start_date']),
        unnest([source_id IS NULL, attribute_name IS NULL, start_date IS NULL])
    FROM dim_attributes_history
    UNION ALL SELECT ['client_cards_daily', 'credit_cards_info', 'deb_cards_info'][source_id],
        unnest(['id', if(source_id = 1, 'row_actual_from', 'report_dt')]),
        unnest([id IS NULL, period IS NULL])
    FROM feed_rows
),
checked (table_name, column_names) AS (
    VALUES ('stored_monthly_attrs', ['client_id', 'attribute_id', 'report_dt']),
           ('dim_attributes_history', ['source_id', 'attribute_name', 'start_date']),
           ('client_cards_daily', ['id', 'row_actual_from']),
           ('credit_cards_info', ['id', 'report_dt']), ('deb_cards_info', ['id', 'report_dt'])
)
SELECT table_name, column_name, count(is_null) AS row_count, count(*) FILTER (is_null) AS null_count
FROM (SELECT table_name, unnest(column_names) AS column_name FROM checked)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
