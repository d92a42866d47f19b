SELECT fact.client_id AS old_client_id, fresh.client_id, attribute_id, report_dt, attribute_value,
    CASE WHEN saved.client_id IS NULL THEN 'unknown_key'
         WHEN fresh.client_id IS NULL THEN 'former_client' ELSE 'mapped' END AS status
FROM stored_monthly_attrs AS fact
LEFT JOIN stored_client_keys AS saved ON saved.client_id = fact.client_id
LEFT JOIN client_keys AS fresh ON fresh.id = saved.raw_client_id
