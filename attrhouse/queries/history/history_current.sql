SELECT source_id, attribute_name FROM dim_attributes_history WHERE is_current = 1 AND is_deleted = 0
