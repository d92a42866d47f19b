WITH cells AS (
    SELECT client_id, report_dt, attribute_id, attribute_value FROM stored_monthly_attrs
    WHERE client_id IS NOT NULL AND report_dt IS NOT NULL AND attribute_id BETWEEN 5 AND 24
    QUALIFY row_number() OVER (
        PARTITION BY client_id, report_dt, attribute_id
        ORDER BY row_update_dtime DESC NULLS LAST, attribute_value DESC NULLS LAST) = 1
)
FROM cells PIVOT (max(attribute_value) FOR attribute_id IN (
    5 AS client_income_amt, 6 AS oi_total_amt, 7 AS act_pl_os_rub_amt, 8 AS payroll_client_nflag,
    9 AS inf_payroll_rub_amt, 10 AS legal_entity_amt, 11 AS inc_avg_risk_rub_amt,
    12 AS otf_loan_rub_amt, 13 AS otf_fee_rub_amt, 14 AS inf_transfer_rub_amt, 15 AS cc_ever_nflag,
    16 AS onl_bank_active_1m_nfalg, 17 AS auto_pay_active_qty, 18 AS cl_income_1m_amt,
    19 AS dep_acc_1st_open_dt, 20 AS wdr_cash_6m_amt, 21 AS cash_op_6m_amt, 22 AS cash_3m_qty,
    23 AS lst_balance_amt, 24 AS card_active_1m_nflag
))
