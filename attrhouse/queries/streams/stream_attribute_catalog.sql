WITH mentions AS (
    SELECT source_id, listed_dt, unnest(attribute_names) AS attribute_name,
        listing_id IN (SELECT listing_id FROM newest_listings) AS is_newest
    FROM listings
)
SELECT source_id, attribute_name, min(listed_dt) AS first_listed_dt, max(listed_dt)
    AS last_listed_dt,
    bool_or(is_newest)::INT AS is_current, (NOT bool_or(is_newest))::INT AS is_deleted
FROM mentions GROUP BY ALL
