WITH named AS (FROM dim_attributes_history
    WHERE source_id IS NOT NULL AND attribute_name IS NOT NULL),
earlier AS (
    SELECT source_id, attribute_name FROM named
    WHERE DATE '2024-01-22' BETWEEN start_date AND end_date
),
later AS (
    SELECT source_id, attribute_name FROM named
    WHERE DATE '2024-03-22' BETWEEN start_date AND end_date
)
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'retired' FROM (FROM earlier EXCEPT FROM later)
