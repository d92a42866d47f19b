FROM dim_attributes_history
UNION ALL
SELECT source_id, attribute_name, min(effective_dt), DATE '9999-12-31', 1, 0
FROM attribute_requests
ANTI JOIN (FROM dim_attributes_history WHERE is_current = 1) USING (source_id, attribute_name)
WHERE change_kind = 'add' AND source_id IS NOT NULL AND effective_dt IS NOT NULL
  AND length(attribute_name) <= 255
GROUP BY source_id, attribute_name
