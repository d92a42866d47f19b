SELECT source_id, attribute_name, attribute_id FROM attribute_catalog
