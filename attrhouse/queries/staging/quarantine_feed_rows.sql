SELECT source_id, arrival_seq, id,
    CASE WHEN id IS NULL THEN 'null_id' WHEN period IS NULL THEN 'null_period' ELSE 'bad_period' END
        AS reason
FROM feed_rows ANTI JOIN accepted USING (source_id, arrival_seq)
