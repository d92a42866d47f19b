SELECT source_id, attribute_name, start_date, coalesce(retired_dt - 1, end_date) AS end_date,
    if(retired_dt IS NULL, is_current, 0) AS is_current,
    if(retired_dt IS NULL, is_deleted, 1) AS is_deleted
FROM (
    SELECT *, (
        SELECT min(effective_dt) FROM attribute_requests
        WHERE change_kind = 'retire' AND source_id = own.source_id
          AND attribute_name = own.attribute_name AND effective_dt > own.start_date
          AND own.is_current = 1
    ) AS retired_dt
    FROM dim_attributes_history AS own
)
