SELECT request_id, requests.id, as_of_dt, row_actual_from,
    srv_mb_nflag, cc_stoplist, lne_tot_debt_int_ovrd_rub_amt, lne_tot_debt_ovrd_rub_amt
FROM requests
LEFT JOIN daily_versions
    ON daily_versions.id = requests.id AND as_of_dt BETWEEN first_day AND last_day
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY first_day DESC) = 1
