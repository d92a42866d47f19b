SELECT id, arrival_seq, client_id
FROM client_cards_daily LEFT JOIN stored_client_keys ON raw_client_id = id
