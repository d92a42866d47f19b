WITH trimmed AS (
    SELECT client_id, attribute_id, report_dt, attribute_value, data_type,
        trim(attribute_value, ' ') AS text
    FROM stored_monthly_attrs LEFT JOIN attribute_catalog USING (attribute_id)
),
parsed AS (
    SELECT * EXCLUDE (text),
        CASE WHEN data_type = 'INT' AND regexp_full_match(text, '[+-]?[0-9]+')
            THEN try_cast(text AS INT) END AS value_int,
        CASE WHEN data_type = 'DECIMAL'
            AND regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(try_cast(text AS DECIMAL(38, 20)) AS DECIMAL(18, 2)) END AS value_decimal,
        CASE WHEN data_type = 'DATE' AND regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND text >= '0001' THEN try_cast(text AS DATE) END AS value_date,
        CASE WHEN data_type = 'STRING' THEN attribute_value END AS value_string
    FROM trimmed
)
SELECT *,
    CASE WHEN data_type IS NULL THEN 'unknown_attribute'
         WHEN attribute_value IS NULL THEN 'missing'
         WHEN value_int IS NULL AND value_decimal IS NULL AND value_date IS NULL
            AND value_string IS NULL THEN 'invalid'
         ELSE 'ok' END AS status
FROM parsed
