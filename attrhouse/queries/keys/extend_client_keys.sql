SELECT raw_client_id, client_id, false AS is_new FROM stored_client_keys
UNION ALL
SELECT id,
    (SELECT coalesce(max(client_id), 0) FROM stored_client_keys) + row_number() OVER (ORDER BY id),
    true
FROM client_keys WHERE id NOT IN (SELECT raw_client_id FROM stored_client_keys)
