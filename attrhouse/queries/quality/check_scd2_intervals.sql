WITH compared AS (
    SELECT *, (
        SELECT max(last_day) FROM daily_versions
        WHERE id = own.id AND first_day < own.first_day AND first_day <= last_day
          AND own.first_day <= own.last_day
    ) AS covered_until
    FROM daily_versions AS own
)
SELECT id, row_actual_from, row_actual_to,
    CASE WHEN last_day < first_day THEN 'reversed' WHEN first_day <= covered_until THEN 'overlap'
         WHEN first_day > covered_until + 1 THEN 'gap' END AS problem,
    covered_until::TEXT AS previous_end
FROM compared WHERE problem IS NOT NULL
