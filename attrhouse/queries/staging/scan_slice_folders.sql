SELECT ['client_cards_daily', 'credit_cards_info', 'deb_cards_info'][source_id] AS source_name,
    slice_value, count(*) AS row_count, [11, 17, 15][source_id] AS column_count,
    count(DISTINCT id) AS distinct_ids, min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq
FROM feed_rows GROUP BY source_id, slice_value
