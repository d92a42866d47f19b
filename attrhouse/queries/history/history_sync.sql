WITH listed AS (
    SELECT DISTINCT source_id, listed_dt, unnest(attribute_names) AS attribute_name
    FROM newest_listings
),
judged AS (
    SELECT *, (is_current = 1 AND start_date < listed_dt AND attribute_name IS NOT NULL
        AND NOT list_contains(attribute_names, attribute_name)) IS TRUE AS dropped
    FROM dim_attributes_history LEFT JOIN newest_listings USING (source_id)
)
SELECT source_id, attribute_name, start_date, if(dropped, listed_dt - 1, end_date) AS end_date,
    if(dropped, 0, is_current) AS is_current, if(dropped, 1, is_deleted) AS is_deleted
FROM judged
UNION ALL
SELECT source_id, attribute_name, listed_dt, DATE '9999-12-31', 1, 0
FROM listed
ANTI JOIN (FROM dim_attributes_history WHERE is_current = 1) USING (source_id, attribute_name)
