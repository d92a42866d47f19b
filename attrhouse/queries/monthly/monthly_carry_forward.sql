WITH spans AS (
    SELECT source_id, id, attribute_name, min(report_dt) AS first_dt, max(report_dt) AS last_dt
    FROM monthly_values GROUP BY ALL
),
grid AS (
    SELECT id, attribute_name, report_dt
    FROM spans JOIN (SELECT DISTINCT source_id, report_dt FROM monthly_values) USING (source_id)
    WHERE report_dt BETWEEN first_dt AND last_dt
)
SELECT grid.*, arg_max(known.attribute_value, known.report_dt) AS attribute_value,
    max(known.report_dt) AS value_dt
FROM grid LEFT JOIN (FROM monthly_values WHERE attribute_value IS NOT NULL) AS known
    ON known.id = grid.id AND known.attribute_name = grid.attribute_name
    AND known.report_dt <= grid.report_dt
GROUP BY ALL
