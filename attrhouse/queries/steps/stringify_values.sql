SELECT arrival_seq, COLUMNS('_(amt|qty|nflag|nfalg|open_dt)$')::TEXT FROM deb_cards_info
