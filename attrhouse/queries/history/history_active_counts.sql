SELECT source_id, as_of_dt,
    count(DISTINCT attribute_name) FILTER (as_of_dt BETWEEN start_date AND end_date) AS active_count
FROM (
    SELECT *, unnest(['2024-01-22', '2024-02-22', '2024-03-22']::DATE[]) AS as_of_dt
    FROM dim_attributes_history WHERE source_id IS NOT NULL
)
GROUP BY ALL
