WITH ordered AS (
    SELECT *, (try_cast(attribute_value AS DECIMAL(18, 2)), attribute_value) AS sort_key
    FROM monthly_values
)
SELECT attribute_name, report_dt, count(*) AS row_count,
    count(*) FILTER (attribute_value IS NULL) AS null_count,
    count(DISTINCT attribute_value) AS distinct_count,
    arg_min(attribute_value, sort_key) AS min_value, arg_max(attribute_value, sort_key) AS max_value
FROM ordered GROUP BY ALL
