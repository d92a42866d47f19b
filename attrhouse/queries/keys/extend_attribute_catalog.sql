WITH unknown AS (
    SELECT source_id, attribute_name FROM attr_observations
    SEMI JOIN source_registry USING (source_id)
    WHERE attribute_name IS NOT NULL
    EXCEPT SELECT source_id, attribute_name FROM attribute_catalog
)
SELECT attribute_id, source_id, attribute_name, data_type, false AS is_new FROM attribute_catalog
UNION ALL
SELECT ((SELECT count(*) FROM attribute_catalog)
        + row_number() OVER (ORDER BY source_id, attribute_name))::INT,
    source_id, attribute_name, coalesce(data_type, 'STRING'), true
FROM unknown LEFT JOIN type_endings ON ends_with(attribute_name, ending)
