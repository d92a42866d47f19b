SELECT change_month, from_state, to_state, count(*) AS moves, count(DISTINCT id) AS clients
FROM (
    SELECT id, row_actual_from[:7] AS change_month, row_number() OVER series AS place,
        lag(cc_stoplist) OVER series AS from_state, cc_stoplist AS to_state
    FROM daily_versions WINDOW series AS (PARTITION BY id ORDER BY first_day)
)
WHERE place > 1 AND from_state IS DISTINCT FROM to_state
GROUP BY ALL
