WITH snapshots AS (SELECT *, try_cast(report_dt AS DATE) AS day FROM winners WHERE source_id > 1),
latest AS (
    SELECT request_id, snapshots.* FROM requests JOIN snapshots USING (id) WHERE day <= as_of_dt
    QUALIFY day = max(day) OVER (PARTITION BY request_id, source_id)
)
SELECT r.request_id, r.id, r.as_of_dt, d.row_actual_from,
    d.srv_mb_nflag, d.cc_stoplist, d.lne_tot_debt_int_ovrd_rub_amt, d.lne_tot_debt_ovrd_rub_amt,
    c.report_dt AS credit_report_dt,
    c.client_income_amt, c.oi_total_amt, c.act_pl_os_rub_amt, c.payroll_client_nflag,
    c.inf_payroll_rub_amt, c.legal_entity_amt, c.inc_avg_risk_rub_amt, c.otf_loan_rub_amt,
    c.otf_fee_rub_amt, c.inf_transfer_rub_amt, c.cc_ever_nflag,
    b.report_dt AS debit_report_dt,
    b.onl_bank_active_1m_nfalg, b.auto_pay_active_qty, b.cl_income_1m_amt, b.dep_acc_1st_open_dt,
    b.wdr_cash_6m_amt, b.cash_op_6m_amt, b.cash_3m_qty, b.lst_balance_amt, b.card_active_1m_nflag
FROM requests AS r
LEFT JOIN (FROM latest WHERE source_id = 2) AS c ON c.request_id = r.request_id
LEFT JOIN (FROM latest WHERE source_id = 3) AS b ON b.request_id = r.request_id
LEFT JOIN daily_versions AS d ON d.id = r.id AND r.as_of_dt BETWEEN d.first_day AND d.last_day
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY d.first_day DESC) = 1
