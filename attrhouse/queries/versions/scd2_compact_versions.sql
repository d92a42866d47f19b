WITH attributes AS (
    SELECT id, first_day, last_day, unnest(names) AS attribute_name, unnest(texts)
        AS attribute_value
    FROM daily_versions WHERE first_day <= last_day
),
marked AS (
    SELECT *, (first_day = lag(last_day) OVER series + 1
        AND attribute_value IS NOT DISTINCT FROM lag(attribute_value) OVER series) IS TRUE
            AS continues
    FROM attributes WINDOW series AS (PARTITION BY id, attribute_name ORDER BY first_day)
),
runs AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (
        PARTITION BY id, attribute_name ORDER BY first_day) AS run
    FROM marked
)
SELECT id, attribute_name, attribute_value, min(first_day)::TEXT AS row_actual_from,
    arg_max(last_day, first_day)::TEXT AS row_actual_to, count(*) AS versions
FROM runs GROUP BY id, attribute_name, attribute_value, run
