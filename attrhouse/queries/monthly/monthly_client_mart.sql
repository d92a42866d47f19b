WITH months AS (SELECT DISTINCT id, report_dt FROM winners WHERE source_id > 1)
SELECT m.id, m.report_dt,
    d.id IS NOT NULL AS has_daily, c.id IS NOT NULL AS has_credit, b.id IS NOT NULL AS has_debit,
    d.srv_mb_nflag, d.cc_stoplist, d.lne_tot_debt_int_ovrd_rub_amt, d.lne_tot_debt_ovrd_rub_amt,
    c.client_income_amt, c.oi_total_amt, c.act_pl_os_rub_amt, c.payroll_client_nflag,
    c.inf_payroll_rub_amt, c.legal_entity_amt, c.inc_avg_risk_rub_amt, c.otf_loan_rub_amt,
    c.otf_fee_rub_amt, c.inf_transfer_rub_amt, c.cc_ever_nflag,
    b.onl_bank_active_1m_nfalg, b.auto_pay_active_qty, b.cl_income_1m_amt, b.dep_acc_1st_open_dt,
    b.wdr_cash_6m_amt, b.cash_op_6m_amt, b.cash_3m_qty, b.lst_balance_amt, b.card_active_1m_nflag
FROM months AS m
LEFT JOIN (FROM winners WHERE source_id = 2) AS c ON c.id = m.id AND c.report_dt = m.report_dt
LEFT JOIN (FROM winners WHERE source_id = 3) AS b ON b.id = m.id AND b.report_dt = m.report_dt
LEFT JOIN daily_versions AS d
    ON d.id = m.id AND m.report_dt BETWEEN d.row_actual_from AND d.row_actual_to
QUALIFY row_number() OVER (PARTITION BY m.id, m.report_dt ORDER BY d.row_actual_from DESC) = 1
