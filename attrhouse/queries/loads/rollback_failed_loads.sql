WITH failed AS (SELECT loading_id FROM latest_attempts WHERE load_status = 'failed'),
sound AS (
    SELECT source_id, id, report_dt, max(arrival_seq) AS restored_seq
    FROM accepted ANTI JOIN failed USING (loading_id) GROUP BY ALL
)
SELECT source_id, id, report_dt, arrival_seq AS withdrawn_seq, restored_seq,
    if(restored_seq IS NULL, 'deleted', 'restored') AS outcome
FROM winners SEMI JOIN failed USING (loading_id) LEFT JOIN sound USING (source_id, id, report_dt)
WHERE source_id > 1
