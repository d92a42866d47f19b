WITH scaled AS (
    SELECT *, sign(amount) * ln(1 + abs(amount::DOUBLE)) AS x FROM monthly_amounts
    WHERE amount IS NOT NULL
),
measured AS (
    SELECT a.attribute_name AS attribute_a, b.attribute_name AS attribute_b, count(*) AS size,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM scaled AS a JOIN scaled AS b USING (id, report_dt)
    WHERE a.attribute_name < b.attribute_name GROUP BY ALL
),
amount_names AS (
    SELECT unnest([
        'client_income_amt', 'oi_total_amt', 'act_pl_os_rub_amt', 'inf_payroll_rub_amt',
        'legal_entity_amt', 'inc_avg_risk_rub_amt', 'otf_loan_rub_amt', 'otf_fee_rub_amt',
        'inf_transfer_rub_amt', 'cl_income_1m_amt', 'wdr_cash_6m_amt', 'cash_op_6m_amt',
        'lst_balance_amt']) AS name
)
SELECT a.name AS attribute_a, b.name AS attribute_b, coalesce(size, 0) AS pair_count, correlation
FROM amount_names AS a JOIN amount_names AS b ON a.name < b.name
LEFT JOIN measured ON measured.attribute_a = a.name AND measured.attribute_b = b.name
