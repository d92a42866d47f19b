-- All columns but the run time.
SELECT attribute_id, attribute_name, 'Attribute ' || attribute_name AS attribute_description,
    data_type, source_id, update_frequency
FROM attribute_catalog
