WITH overdue AS (
    SELECT id, first_day, last_day, lne_tot_debt_ovrd_rub_amt AS debt
    FROM daily_versions WHERE lne_tot_debt_ovrd_rub_amt > 0 AND first_day <= last_day
),
starts AS (
    SELECT id, first_day AS spell_start FROM overdue AS own
    WHERE NOT EXISTS (
        FROM overdue WHERE id = own.id AND own.first_day - 1 BETWEEN first_day AND last_day)
)
SELECT overdue.id, spell_start::TEXT AS spell_from, max(last_day)::TEXT AS spell_to,
    count(*) AS versions, max(debt) AS peak_amt
FROM overdue ASOF JOIN starts ON starts.id = overdue.id AND first_day >= spell_start
GROUP BY ALL
