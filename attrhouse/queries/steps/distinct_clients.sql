SELECT id AS raw_client_id FROM client_keys
