SELECT DISTINCT attribute_name, coalesce(data_type, 'STRING') AS data_type,
    'Attribute ' || attribute_name AS attribute_description
FROM dim_attributes_history LEFT JOIN type_endings ON ends_with(attribute_name, ending)
WHERE attribute_name IS NOT NULL
