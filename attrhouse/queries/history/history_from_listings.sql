WITH counted AS (
    FROM listings QUALIFY listing_id = max(listing_id) OVER (PARTITION BY source_id, listed_dt)
),
mentions AS (
    SELECT *, (
        SELECT min(listed_dt) FROM counted
        WHERE source_id = own.source_id AND listed_dt > own.listed_dt
          AND NOT list_contains(attribute_names, own.attribute_name)
    ) AS missed_dt
    FROM (SELECT source_id, listed_dt, unnest(attribute_names) AS attribute_name
        FROM counted) AS own
)
SELECT source_id, attribute_name, min(listed_dt) AS start_date,
    coalesce(missed_dt - 1, DATE '9999-12-31') AS end_date,
    (missed_dt IS NULL)::INT AS is_current, (missed_dt IS NOT NULL)::INT AS is_deleted
FROM mentions GROUP BY source_id, attribute_name, missed_dt
