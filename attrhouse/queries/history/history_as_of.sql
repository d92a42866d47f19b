FROM dim_attributes_history WHERE start_date <= DATE '2024-02-22' AND end_date >= DATE '2024-02-22'
