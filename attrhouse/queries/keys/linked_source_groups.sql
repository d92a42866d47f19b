WITH RECURSIVE sharing AS (
    SELECT own.source_id, other.source_id AS other_id, attribute_name
    FROM registered_names AS own JOIN registered_names AS other USING (attribute_name)
    WHERE own.source_id <> other.source_id
),
reach (source_id, reached_id) AS (
    SELECT source_id, source_id FROM source_registry
    UNION
    SELECT reach.source_id, other_id FROM reach JOIN sharing ON sharing.source_id = reached_id
)
SELECT source_id, min(reached_id) AS group_id, count(*) AS group_size,
    (SELECT count(DISTINCT attribute_name) FROM sharing WHERE sharing.source_id = reach.source_id)
        AS shared_names
FROM reach GROUP BY source_id
