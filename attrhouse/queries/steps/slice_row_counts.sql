SELECT source_id, slice_value, count(*) AS row_count, max(arrival_seq) AS last_seq
FROM feed_rows GROUP BY ALL
