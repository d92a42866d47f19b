SELECT source_id, loading_id, count(*) AS pending_rows,
    (SELECT count(*) FROM attempts WHERE loading_id = own.loading_id) AS attempts,
    (SELECT load_status FROM latest_attempts WHERE loading_id = own.loading_id) AS last_status
FROM feed_rows AS own
WHERE loading_id IS NOT NULL
  AND loading_id NOT IN (SELECT loading_id FROM attempts WHERE load_status = 'success')
GROUP BY source_id, loading_id
