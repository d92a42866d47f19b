FROM stored_monthly_attrs
