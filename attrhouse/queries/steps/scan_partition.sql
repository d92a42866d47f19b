FROM credit_cards_info
