SELECT id AS raw_client_id, client_id FROM client_keys
