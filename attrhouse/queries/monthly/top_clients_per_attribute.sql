SELECT attribute_name, report_dt,
    row_number() OVER (PARTITION BY attribute_name, report_dt ORDER BY amount DESC, id)::INT
        AS place,
    id, amount
FROM monthly_amounts WHERE amount IS NOT NULL
QUALIFY place <= 10
