SELECT id, row_actual_from, least(last_day, next_start - 1)::TEXT AS row_actual_to,
    coalesce(next_start <= last_day, false) AS shortened,
    srv_mb_nflag, cc_stoplist, lne_tot_debt_int_ovrd_rub_amt, lne_tot_debt_ovrd_rub_amt
FROM (
    SELECT *, lead(first_day) OVER (PARTITION BY id ORDER BY first_day) AS next_start
    FROM daily_versions WHERE first_day <= last_day
)
