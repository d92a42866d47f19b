WITH compared AS (
    SELECT source_id, arrival_seq, id, lag(arrival_seq) OVER deliveries AS previous_seq,
        row_hash_val = lag(row_hash_val) OVER deliveries AS same_hash,
        texts IS NOT DISTINCT FROM lag(texts) OVER deliveries AS same_values
    FROM feed_rows WHERE id IS NOT NULL AND period IS NOT NULL AND row_hash_val IS NOT NULL
    WINDOW deliveries AS (PARTITION BY source_id, id, period ORDER BY arrival_seq)
)
SELECT source_id, arrival_seq, id, previous_seq,
    if(same_hash, 'stale_hash', 'needless_change') AS problem
FROM compared WHERE same_hash <> same_values
