WITH series AS (
    SELECT id, source_id, attribute_name,
        list(attribute_value ORDER BY observed_dt, observation_id)
            FILTER (received_dtime < TIMESTAMP '2024-02-23') AS early,
        list(attribute_value ORDER BY observed_dt, observation_id) AS whole
    FROM attr_observations
    WHERE id IS NOT NULL AND source_id IS NOT NULL AND attribute_name IS NOT NULL
      AND observed_dt <= DATE '2024-02-22'
    GROUP BY ALL
)
SELECT id, source_id, attribute_name, early IS NOT NULL AS known_then,
    early[-1] AS value_then, whole[-1] AS value_now,
    early IS NULL OR early[-1] IS DISTINCT FROM whole[-1] AS revised
FROM series
