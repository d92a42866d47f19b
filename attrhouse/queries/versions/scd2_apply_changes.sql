WITH stored AS (
    SELECT id, attribute_name, attribute_value, try_cast(row_actual_from AS DATE) AS day
    FROM winner_values WHERE source_id = 1 AND slice_value = '9999-12-31'
    QUALIFY row_actual_from = max(row_actual_from) OVER (PARTITION BY id)
),
days AS (
    FROM stored
    UNION ALL
    SELECT id, attribute_name, seen.attribute_value, observed_dt
    FROM observed_days AS seen LEFT JOIN stored USING (id, attribute_name)
    WHERE source_id = 1 AND (day IS NULL OR observed_dt > day) AND attribute_name IN (
        'srv_mb_nflag', 'cc_stoplist', 'lne_tot_debt_int_ovrd_rub_amt', 'lne_tot_debt_ovrd_rub_amt')
),
changes AS (
    FROM days
    QUALIFY [attribute_value] IS DISTINCT FROM
        lag([attribute_value]) OVER (PARTITION BY id, attribute_name ORDER BY day)
)
SELECT id, attribute_name, attribute_value, day::TEXT AS row_actual_from,
    coalesce((lead(day) OVER (PARTITION BY id, attribute_name ORDER BY day) - 1)::TEXT,
        '9999-12-31')
        AS row_actual_to
FROM changes
