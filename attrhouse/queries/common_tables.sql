-- Named subqueries that the statements beside the queries build on. DuckDB dialect.
WITH period_texts AS (
    SELECT row_actual_from AS text FROM client_cards_daily
    UNION SELECT coalesce(row_actual_to, '9999-12-31') FROM client_cards_daily
    UNION SELECT report_dt FROM credit_cards_info
    UNION SELECT report_dt FROM deb_cards_info
    UNION SELECT report_dt FROM stored_monthly_attrs
),
real_dates AS (
    SELECT text FROM period_texts
    WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
),

-- Each feed with its source, slice, period, validity and its business values as texts.
daily AS (
    SELECT *, 1::BIGINT AS source_id, 1 AS first_attribute,
        row_actual_from AS period, coalesce(row_actual_to, '9999-12-31') AS slice_value,
        ['srv_mb_nflag', 'cc_stoplist', 'lne_tot_debt_int_ovrd_rub_amt',
         'lne_tot_debt_ovrd_rub_amt'] AS names,
        [srv_mb_nflag::TEXT, cc_stoplist, lne_tot_debt_int_ovrd_rub_amt::TEXT,
         lne_tot_debt_ovrd_rub_amt::TEXT] AS texts
    FROM client_cards_daily
),
credit AS (
    SELECT *, 2::BIGINT AS source_id, 5 AS first_attribute,
        report_dt AS period, report_dt AS slice_value,
        ['client_income_amt', 'oi_total_amt', 'act_pl_os_rub_amt', 'payroll_client_nflag',
         'inf_payroll_rub_amt', 'legal_entity_amt', 'inc_avg_risk_rub_amt', 'otf_loan_rub_amt',
         'otf_fee_rub_amt', 'inf_transfer_rub_amt', 'cc_ever_nflag'] AS names,
        [client_income_amt::TEXT, oi_total_amt::TEXT, act_pl_os_rub_amt::TEXT,
         payroll_client_nflag::TEXT, inf_payroll_rub_amt::TEXT, legal_entity_amt::TEXT,
         inc_avg_risk_rub_amt::TEXT, otf_loan_rub_amt::TEXT, otf_fee_rub_amt::TEXT,
         inf_transfer_rub_amt::TEXT, cc_ever_nflag::TEXT] AS texts
    FROM credit_cards_info
),
debit AS (
    SELECT *, 3::BIGINT AS source_id, 16 AS first_attribute,
        report_dt AS period, report_dt AS slice_value,
        ['onl_bank_active_1m_nfalg', 'auto_pay_active_qty', 'cl_income_1m_amt',
         'dep_acc_1st_open_dt', 'wdr_cash_6m_amt', 'cash_op_6m_amt', 'cash_3m_qty',
         'lst_balance_amt', 'card_active_1m_nflag'] AS names,
        [onl_bank_active_1m_nfalg::TEXT, auto_pay_active_qty::TEXT, cl_income_1m_amt::TEXT,
         dep_acc_1st_open_dt::TEXT, wdr_cash_6m_amt::TEXT, cash_op_6m_amt::TEXT, cash_3m_qty::TEXT,
         lst_balance_amt::TEXT, card_active_1m_nflag::TEXT] AS texts
    FROM deb_cards_info
),
feed_rows AS (
    FROM daily UNION ALL BY NAME FROM credit UNION ALL BY NAME FROM debit
),
accepted AS (
    FROM feed_rows
    WHERE id IS NOT NULL AND period IN (FROM real_dates) AND slice_value IN (FROM real_dates)
),
winners AS (
    FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY source_id, id, period ORDER BY slice_value DESC, arrival_seq DESC) = 1
),
daily_versions AS (
    SELECT * REPLACE (slice_value AS row_actual_to),
        try_cast(period AS DATE) AS first_day, try_cast(slice_value AS DATE) AS last_day
    FROM winners WHERE source_id = 1
),
winner_values AS (
    SELECT source_id, id, arrival_seq, slice_value, report_dt, row_actual_from, row_actual_to,
        row_update_dtime, loading_id AS row_loading_id, row_hash_val,
        (first_attribute + unnest(range(len(names))))::INT AS attribute_id,
        unnest(names) AS attribute_name, unnest(texts) AS attribute_value
    FROM winners
),
monthly_values AS (FROM winner_values WHERE source_id > 1),
monthly_amounts AS (
    SELECT id, report_dt, attribute_name, try_cast(attribute_value AS DECIMAL(18, 2)) AS amount
    FROM monthly_values WHERE ends_with(attribute_name, '_amt')
),
client_keys AS (
    SELECT id, row_number() OVER (ORDER BY id) AS client_id
    FROM (SELECT DISTINCT id FROM feed_rows WHERE id IS NOT NULL)
),
slices AS (SELECT source_id, slice_value, count(*) AS row_count FROM feed_rows GROUP BY ALL),

type_endings (ending, data_type) AS (
    VALUES ('_dt', 'DATE'), ('_from', 'DATE'), ('_to', 'DATE'), ('_amt', 'DECIMAL'),
           ('_nflag', 'INT'), ('_nfalg', 'INT'), ('_qty', 'INT')
),
registered_names AS (
    SELECT source_id, update_frequency, attribute_name, min(place) AS place
    FROM (
        SELECT *, unnest(business_columns) AS attribute_name,
            generate_subscripts(business_columns, 1) AS place
        FROM source_registry
    )
    WHERE attribute_name IS NOT NULL GROUP BY ALL
),
attribute_catalog AS (
    SELECT row_number() OVER (ORDER BY source_id, place)::INT AS attribute_id, source_id,
        attribute_name, coalesce(data_type, 'STRING') AS data_type, update_frequency
    FROM registered_names LEFT JOIN type_endings ON ends_with(attribute_name, ending)
),

observed_days AS (
    FROM attr_observations
    WHERE id IS NOT NULL AND source_id IS NOT NULL AND attribute_name IS NOT NULL
      AND observed_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, source_id, attribute_name, observed_dt ORDER BY observation_id DESC) = 1
),
observed_versions AS (
    SELECT id, source_id, attribute_name, attribute_value, observed_dt::TEXT AS row_actual_from,
        coalesce((lead(observed_dt) OVER (
            PARTITION BY id, source_id, attribute_name ORDER BY observed_dt) - 1)::TEXT,
            '9999-12-31') AS row_actual_to
    FROM (
        FROM observed_days
        QUALIFY [attribute_value] IS DISTINCT FROM lag([attribute_value]) OVER (
            PARTITION BY id, source_id, attribute_name ORDER BY observed_dt)
    )
),
requests AS (SELECT DISTINCT * FROM lookup_requests),
attempts AS (SELECT DISTINCT * FROM load_attempts),
latest_attempts AS (
    FROM attempts
    QUALIFY row_number() OVER (
        PARTITION BY loading_id ORDER BY load_start_dtime DESC, attempt_id DESC) = 1
),
listings AS (
    SELECT DISTINCT listing_id, source_id, listed_dt,
        [name FOR name IN attribute_names IF length(name) <= 255] AS attribute_names
    FROM attribute_listings
    WHERE source_id IS NOT NULL AND listed_dt IS NOT NULL
      AND attribute_listings.attribute_names IS NOT NULL
),
newest_listings AS (
    FROM listings
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY listed_dt DESC, listing_id DESC) = 1
)
