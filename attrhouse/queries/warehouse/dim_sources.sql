-- All columns but the run time.
SELECT source_id, source_name, source_description, update_frequency,
    '2023-01-01 00:00:00' AS valid_from, '9999-12-31 00:00:00' AS valid_to
FROM source_registry
