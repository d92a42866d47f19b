WITH days AS (SELECT DATE '2023-01-01' + range::INT AS day FROM range(365)),
in_force AS (
    SELECT day, id, lne_tot_debt_ovrd_rub_amt AS debt
    FROM days JOIN daily_versions ON day BETWEEN first_day AND last_day
    QUALIFY first_day = max(first_day) OVER (PARTITION BY day, id)
)
SELECT id, last_day(day)::TEXT AS report_dt, count(*)::INT AS covered_days,
    sum(debt)::DOUBLE / count(*) AS mean_amt, max(debt) AS max_amt
FROM in_force WHERE debt IS NOT NULL GROUP BY ALL
