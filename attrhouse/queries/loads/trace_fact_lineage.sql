SELECT client_id, attribute_id, report_dt, attribute_value, facts.source_id, row_loading_id,
    raw_client_id, source_name, attribute_name, coalesce(tries, 0) AS attempts, attempt_id,
    load_status, load_start_dtime, load_end_dtime
FROM stored_monthly_attrs AS facts
LEFT JOIN stored_client_keys USING (client_id)
LEFT JOIN source_registry USING (source_id)
LEFT JOIN attribute_catalog USING (attribute_id)
LEFT JOIN latest_attempts ON loading_id = row_loading_id
LEFT JOIN (SELECT loading_id, count(*) AS tries FROM attempts GROUP BY ALL) USING (loading_id)
