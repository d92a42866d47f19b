"""The bank's three client feeds, used as the default sources for jobs."""

from attrhouse.sources.registry import DAILY, MONTHLY, Source, enumerate_attributes

# Business columns of each feed. Spelling and order match the source schema.
_DAILY_COLUMNS = (
    "srv_mb_nflag",
    "cc_stoplist",
    "lne_tot_debt_int_ovrd_rub_amt",
    "lne_tot_debt_ovrd_rub_amt",
)
_CREDIT_COLUMNS = (
    "client_income_amt",
    "oi_total_amt",
    "act_pl_os_rub_amt",
    "payroll_client_nflag",
    "inf_payroll_rub_amt",
    "legal_entity_amt",
    "inc_avg_risk_rub_amt",
    "otf_loan_rub_amt",
    "otf_fee_rub_amt",
    "inf_transfer_rub_amt",
    "cc_ever_nflag",
)
_DEBIT_COLUMNS = (
    "onl_bank_active_1m_nfalg",
    "auto_pay_active_qty",
    "cl_income_1m_amt",
    "dep_acc_1st_open_dt",
    "wdr_cash_6m_amt",
    "cash_op_6m_amt",
    "cash_3m_qty",
    "lst_balance_amt",
    "card_active_1m_nflag",
)

CLIENT_CARDS = Source(
    1,
    "client_cards_daily",
    DAILY,
    enumerate_attributes(1, _DAILY_COLUMNS),
    "Service, stop list and arrears",
)
CREDIT_CARDS = Source(
    2,
    "credit_cards_info",
    MONTHLY,
    enumerate_attributes(5, _CREDIT_COLUMNS),
    "Income and lending figures",
)
DEBIT_CARDS = Source(
    3,
    "deb_cards_info",
    MONTHLY,
    enumerate_attributes(16, _DEBIT_COLUMNS),
    "Account use and balances",
)

BANK_SOURCES = (CLIENT_CARDS, CREDIT_CARDS, DEBIT_CARDS)
MONTHLY_SOURCES = (CREDIT_CARDS, DEBIT_CARDS)
