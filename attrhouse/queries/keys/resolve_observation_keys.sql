SELECT DISTINCT observation_id, client_id, attribute_id,
    CASE WHEN client_id IS NOT NULL AND attribute_id IS NOT NULL THEN 'ok'
         WHEN attribute_id IS NOT NULL THEN 'unknown_client'
         WHEN client_id IS NOT NULL THEN 'unknown_attribute' ELSE 'unknown_both' END AS status
FROM attr_observations
LEFT JOIN attribute_catalog USING (source_id, attribute_name)
LEFT JOIN stored_client_keys ON raw_client_id = id
