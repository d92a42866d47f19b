SELECT source_id, attribute_name,
    EXISTS (
        FROM dim_attributes_history WHERE source_id = own.source_id
          AND attribute_name = own.attribute_name) AS in_history,
    count(DISTINCT observation_id) AS outside_count,
    min(observed_dt) AS first_dt, max(observed_dt) AS last_dt
FROM attr_observations AS own
WHERE source_id IS NOT NULL AND attribute_name IS NOT NULL AND observed_dt IS NOT NULL
  AND NOT EXISTS (
    FROM dim_attributes_history WHERE source_id = own.source_id
      AND attribute_name = own.attribute_name AND own.observed_dt BETWEEN start_date AND end_date)
GROUP BY source_id, attribute_name
