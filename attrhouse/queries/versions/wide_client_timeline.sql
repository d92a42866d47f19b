WITH seen AS (
    FROM observed_days WHERE source_id = 1 AND attribute_name IN (
        'srv_mb_nflag', 'cc_stoplist', 'lne_tot_debt_int_ovrd_rub_amt', 'lne_tot_debt_ovrd_rub_amt')
),
cells AS (
    SELECT id, day, attribute_name, last(attribute_value ORDER BY observed_dt) AS text
    FROM (SELECT DISTINCT id, observed_dt AS day FROM seen) JOIN seen USING (id)
    WHERE observed_dt <= day GROUP BY ALL
),
states AS (
    SELECT *,
        [srv_mb_nflag, cc_stoplist, lne_tot_debt_int_ovrd_rub_amt, lne_tot_debt_ovrd_rub_amt]
            AS state
    FROM cells PIVOT (max(text) FOR attribute_name IN (
        'srv_mb_nflag', 'cc_stoplist', 'lne_tot_debt_int_ovrd_rub_amt',
            'lne_tot_debt_ovrd_rub_amt'))
)
SELECT id, day::TEXT AS row_actual_from,
    coalesce((lead(day) OVER (PARTITION BY id ORDER BY day) - 1)::TEXT, '9999-12-31')
        AS row_actual_to,
    * EXCLUDE (id, day, state)
FROM (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY day))
