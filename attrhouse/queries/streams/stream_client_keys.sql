-- All columns but the client key, which depends on the order of arrival.
SELECT raw_client_id, false AS is_new FROM stored_client_keys
UNION
SELECT id, true FROM attr_observations ANTI JOIN stored_client_keys ON raw_client_id = id
WHERE id IS NOT NULL
