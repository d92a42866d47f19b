SELECT source_id, slice_value, arrival_seq, id,
    unnest(names) AS attribute_name, unnest(texts) AS attribute_value
FROM (
    FROM feed_rows
    QUALIFY row_number() OVER (PARTITION BY source_id, slice_value ORDER BY arrival_seq) <= 3
)
