FROM client_cards_daily WHERE arrival_seq IN (SELECT arrival_seq FROM daily_versions)
