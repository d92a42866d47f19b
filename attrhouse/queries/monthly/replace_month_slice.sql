WITH facts AS (
    SELECT source_id, report_dt, client_id::TEXT AS client, attribute_value
    FROM stored_monthly_attrs
    WHERE (source_id = 2 AND report_dt = '2023-02-28') IS NOT TRUE
    UNION ALL
    SELECT source_id, report_dt, id, attribute_value FROM monthly_values
    WHERE source_id = 2 AND report_dt = '2023-02-28'
)
SELECT source_id, report_dt, count(*) AS fact_rows, count(DISTINCT client) AS clients,
    count(*) FILTER (attribute_value IS NULL) AS null_values
FROM facts GROUP BY ALL
