SELECT history.*, attribute_id
FROM dim_attributes_history AS history LEFT JOIN attribute_catalog USING (source_id, attribute_name)
