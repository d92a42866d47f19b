WITH mentions AS (
    SELECT id, source_id FROM feed_rows WHERE id IS NOT NULL
    UNION ALL SELECT raw_client_id, 0 FROM stored_client_keys
)
SELECT in_daily, in_credit, in_debit, has_saved_key,
    count(*) AS clients, sum(own_rows)::BIGINT AS feed_rows
FROM (
    SELECT bool_or(source_id = 1) AS in_daily, bool_or(source_id = 2) AS in_credit,
        bool_or(source_id = 3) AS in_debit, bool_or(source_id = 0) AS has_saved_key,
        count(*) FILTER (source_id > 0) AS own_rows
    FROM mentions GROUP BY id
)
GROUP BY ALL
