WITH numbered AS (
    SELECT *, row_number() OVER () AS place,
        source_id IS NOT NULL AND attribute_name IS NOT NULL AND start_date IS NOT NULL
        AND end_date IS NOT NULL AND is_current IS NOT NULL AND is_deleted IS NOT NULL AS complete
    FROM dim_attributes_history
),
sound AS (FROM numbered WHERE complete AND start_date <= end_date),
problems AS (
    SELECT *, 'missing_field' AS problem FROM numbered WHERE NOT complete
    UNION ALL SELECT *, 'reversed' FROM numbered WHERE complete AND end_date < start_date
    UNION ALL SELECT *, 'flag_mismatch' FROM numbered
    WHERE complete AND NOT (end_date = DATE '9999-12-31' AND is_current = 1 AND is_deleted = 0)
      AND NOT (end_date <> DATE '9999-12-31' AND is_current = 0 AND is_deleted IN (0, 1))
    UNION ALL SELECT *, 'overlap' FROM sound AS own
    WHERE EXISTS (
        FROM sound WHERE source_id = own.source_id AND attribute_name = own.attribute_name
          AND place <> own.place AND start_date <= own.end_date AND own.start_date <= end_date)
)
SELECT source_id, attribute_name, problem, count(*) AS row_count FROM problems GROUP BY ALL
