SELECT id, unnest(names) AS attribute_name, unnest(texts) AS attribute_value,
    row_actual_from, row_actual_to
FROM daily_versions WHERE DATE '2023-04-03' BETWEEN first_day AND last_day
