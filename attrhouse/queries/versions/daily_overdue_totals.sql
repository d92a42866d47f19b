WITH days AS (SELECT DATE '2023-01-01' + range::INT AS as_of_dt FROM range(365)),
in_force AS (
    SELECT as_of_dt, id, lne_tot_debt_ovrd_rub_amt AS debt
    FROM days JOIN daily_versions ON as_of_dt BETWEEN first_day AND last_day
    QUALIFY first_day = max(first_day) OVER (PARTITION BY as_of_dt, id)
)
SELECT as_of_dt, count(id) AS clients, count(*) FILTER (debt > 0) AS overdue_clients,
    coalesce(sum(debt) FILTER (debt > 0), 0)::DECIMAL(28, 2) AS overdue_amt
FROM days LEFT JOIN in_force USING (as_of_dt) GROUP BY ALL
